SELECT ingest_date, events_clean FROM day_volumes WHERE ingest_date IN (FROM event_calendar)
UNION ALL
SELECT ingest_date, events_clean FROM daily_history WHERE ingest_date NOT IN (FROM event_calendar)
