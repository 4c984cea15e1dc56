SELECT ingest_date, feed, count(*) AS row_count FROM judged_rows WHERE reject_reason IS NULL GROUP BY ALL
