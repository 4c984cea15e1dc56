WITH lost AS (
    SELECT customer_id, session_id, count(DISTINCT event_id) AS lost
    FROM ingest_events ANTI JOIN single_events USING (event_id)
    WHERE lower(event_id) NOT IN (FROM placeholders) GROUP BY ALL
)
SELECT customer_id, session_id, min(event_time_utc) AS started_at, max(event_time_utc) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_type = 'error') AS errors,
       coalesce(sum(duration_ms), 0) AS total_duration_ms,
       first(event_type ORDER BY event_time_utc, event_id) AS first_type,
       last(event_type ORDER BY event_time_utc, event_id) AS last_type,
       coalesce(max(lost), 0) AS lost_events
FROM single_events LEFT JOIN lost USING (customer_id, session_id)
WHERE has_session GROUP BY customer_id, session_id
