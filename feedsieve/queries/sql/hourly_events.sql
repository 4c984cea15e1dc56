SELECT ingest_date, date_trunc('hour', event_time_utc) AS hour_utc, count(*) AS event_count
FROM good_events GROUP BY ALL
