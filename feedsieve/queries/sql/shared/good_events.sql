SELECT * FROM ingest_events WHERE reject_reason IS NULL
