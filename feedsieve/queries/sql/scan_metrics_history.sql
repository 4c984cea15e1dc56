SELECT ingest_date, events_clean FROM upsert_daily_metrics
