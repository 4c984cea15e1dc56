SELECT * FROM ingest_orders
