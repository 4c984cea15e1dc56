SELECT ingest_date, feed,
       CASE WHEN c.arrival_no IS NOT NULL THEN 'quarantined' WHEN first_listed IS NULL THEN 'never_listed'
            WHEN first_listed < ingest_date THEN 'listed_earlier' ELSE 'listed_later' END AS cause,
       coalesce(c.reject_reason, '') AS customer_reason,
       count(*) AS row_count, count(DISTINCT customer_id) AS customers
FROM referential_integrity
LEFT JOIN ingest_customers c USING (ingest_date, customer_id)
LEFT JOIN (SELECT customer_id, min(ingest_date) AS first_listed FROM ingest_customers GROUP BY ALL)
USING (customer_id)
WHERE is_orphan GROUP BY ALL
