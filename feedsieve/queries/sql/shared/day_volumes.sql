SELECT ingest_date, count(hour_utc) AS hours_present, coalesce(sum(event_count), 0)::BIGINT AS events_clean
FROM calendar LEFT JOIN hourly_events USING (ingest_date) GROUP BY ingest_date
