WITH visits AS (
    SELECT feed, customer_id, ingest_date AS visited,
           min(ingest_date) OVER (PARTITION BY feed, customer_id) AS first_visit
    FROM (SELECT DISTINCT feed, customer_id, ingest_date FROM judged_rows WHERE reject_reason IS NULL)
)
SELECT ingest_date, d.feed,
       count(DISTINCT customer_id) FILTER (visited = ingest_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (visited > ingest_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d,
       count(DISTINCT customer_id) FILTER (first_visit = ingest_date) AS new_customers
FROM feed_days d
LEFT JOIN visits v ON v.feed = d.feed AND visited BETWEEN ingest_date - 27 AND ingest_date
WHERE d.feed <> 'customers' GROUP BY ingest_date, d.feed
