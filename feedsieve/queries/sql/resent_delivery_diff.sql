WITH compared AS (
    FROM delivered_events
    WHERE place = 1 AND lower(event_id) NOT IN (FROM placeholders)
      AND ingest_date IN (SELECT partition_date FROM events_resent)
)
SELECT ingest_date, event_id,
       CASE WHEN a.resent IS NULL THEN 'added' WHEN b.resent IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
           CASE WHEN a.event_time_utc IS DISTINCT FROM b.event_time_utc THEN 'event_time_utc' END,
           CASE WHEN a.event_type IS DISTINCT FROM b.event_type THEN 'event_type' END,
           CASE WHEN a.platform IS DISTINCT FROM b.platform THEN 'platform' END,
           CASE WHEN a.session_id IS DISTINCT FROM b.session_id THEN 'session_id' END,
           CASE WHEN a.duration_ms IS DISTINCT FROM b.duration_ms THEN 'duration_ms' END)
       END AS changed_columns
FROM (FROM compared WHERE NOT resent) a
FULL JOIN (FROM compared WHERE resent) b USING (ingest_date, event_id)
WHERE changed_columns IS DISTINCT FROM ''
