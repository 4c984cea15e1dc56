-- The best clean delivery of each event.
SELECT *, count(*) OVER copies AS deliveries, min(ingest_date) OVER copies AS first_day
FROM (SELECT *, coalesce(lower(session_id), '') NOT IN (FROM placeholders) AS has_session FROM good_events)
WINDOW copies AS (PARTITION BY event_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY has_session DESC, duration_ms IS NULL, event_time_utc DESC, ingest_date DESC) = 1
