SELECT * FROM ingest_orders WHERE reject_reason IS NULL
