SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
FROM feed_cells
