SELECT ingest_date, feed, count(arrival_no) AS raw_rows,
       count(*) FILTER (place > 1 AND keyless) AS dropped_keyless,
       count(*) FILTER (place > 1 AND NOT keyless) AS dropped_duplicates,
       count(reject_reason) FILTER (place = 1) AS quarantine,
       count(*) FILTER (place = 1 AND reject_reason IS NULL) AS clean
FROM feed_days
LEFT JOIN (SELECT *, coalesce(lower(record_id), '') IN (FROM placeholders) AS keyless
           FROM tagged_rows) USING (ingest_date, feed)
GROUP BY ingest_date, feed
