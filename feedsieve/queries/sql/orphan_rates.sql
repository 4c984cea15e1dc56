SELECT ingest_date, feed, count(f.arrival_no) AS total, total - count(c.arrival_no) AS orphans,
       count(DISTINCT customer_id) FILTER (c.arrival_no IS NULL) AS orphan_customers,
       orphans / greatest(total, 1) AS orphan_rate
FROM feed_days
LEFT JOIN judged_rows f USING (ingest_date, feed)
LEFT JOIN listed_customers c USING (ingest_date, customer_id)
WHERE feed <> 'customers' GROUP BY ingest_date, feed
