SELECT g.*, CASE WHEN l.arrival_no IS NULL THEN 'absent' WHEN l.reject_reason IS NULL THEN 'clean'
                 ELSE 'quarantined' END AS latest_state
FROM (SELECT customer_id, email, created_at_utc, country, status,
             min(ingest_date) OVER customer AS first_clean_day, ingest_date AS last_clean_day
      FROM listed_customers WINDOW customer AS (PARTITION BY customer_id)
      QUALIFY ingest_date = max(ingest_date) OVER customer) g
LEFT JOIN (FROM ingest_customers QUALIFY ingest_date = max(ingest_date) OVER ()) l USING (customer_id)
