-- The flags of a run over the whole calendar with nothing stored before it.
SELECT ingest_date, hours_present,
       CASE WHEN hours_present = 0 THEN 'high' WHEN hours_present < 20 THEN 'medium' END
           AS coverage_severity,
       CASE WHEN usual > 0 AND (usual - events_clean) / usual > 0.5
            THEN (usual - events_clean) / usual END AS drop_ratio
FROM (SELECT *, median(events_clean::DOUBLE)
                    OVER (ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual
      FROM day_volumes)
