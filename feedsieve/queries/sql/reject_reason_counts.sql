SELECT ingest_date, feed, reject_reason, count(*) AS row_count
FROM judged_rows WHERE reject_reason IS NOT NULL GROUP BY ALL
