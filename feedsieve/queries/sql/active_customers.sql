SELECT ingest_date, feed, count(DISTINCT customer_id) FILTER (reject_reason IS NULL) AS active_customers
FROM feed_days LEFT JOIN judged_rows USING (ingest_date, feed)
WHERE feed <> 'customers' GROUP BY ingest_date, feed
