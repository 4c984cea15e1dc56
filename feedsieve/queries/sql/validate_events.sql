SELECT * FROM ingest_events
