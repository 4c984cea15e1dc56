WITH covered AS (
    SELECT hour_utc FROM hourly_events WHERE hour_utc::DATE = ingest_date
    UNION ALL SELECT min(ingest_date) - INTERVAL 1 HOUR FROM event_calendar
    UNION ALL SELECT max(ingest_date) + INTERVAL 24 HOUR FROM event_calendar
)
SELECT hour_utc + INTERVAL 1 HOUR AS gap_start, lead(hour_utc) OVER (ORDER BY hour_utc) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS hours
FROM covered QUALIFY hours > 0
