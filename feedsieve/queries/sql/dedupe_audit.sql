SELECT l.feed, l.arrival_no, l.ingest_date, l.record_id, w.arrival_no AS winner_arrival_no,
       coalesce(list_filter(l.point_names, lambda name, i: l.points[i] IS DISTINCT FROM w.points[i])[1],
                'arrival') AS decided_by
FROM tagged_rows l
JOIN tagged_rows w
  ON w.feed = l.feed AND w.ingest_date = l.ingest_date AND w.record_id IS NOT DISTINCT FROM l.record_id
WHERE l.place > 1 AND w.place = 1
