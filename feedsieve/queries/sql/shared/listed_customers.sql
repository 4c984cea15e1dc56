-- The clean customers of each day.
SELECT * FROM ingest_customers WHERE reject_reason IS NULL
