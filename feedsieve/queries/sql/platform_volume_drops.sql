SELECT *, median(events_clean::DOUBLE) OVER (
           PARTITION BY platform ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS trailing_median,
       CASE WHEN trailing_median > 0 THEN (trailing_median - events_clean) / trailing_median END
           AS drop_ratio,
       coalesce(drop_ratio > 0.5, false) AS volume_drop
FROM (SELECT ingest_date, platform, count(arrival_no) AS events_clean
      FROM (SELECT ingest_date, unnest(['ios', 'android', 'web']) AS platform FROM event_calendar)
      LEFT JOIN good_events USING (ingest_date, platform) GROUP BY ALL)
