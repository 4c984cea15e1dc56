SELECT * FROM hourly_events
UNION ALL
SELECT ingest_date, make_timestamp(epoch_us(hour_utc)), event_count
FROM hourly_history WHERE ingest_date NOT IN (FROM event_calendar)
