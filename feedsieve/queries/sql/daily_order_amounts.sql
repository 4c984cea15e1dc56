SELECT ingest_date, coalesce(country, 'NULL') AS country, coalesce(currency, 'NULL') AS currency,
       coalesce(o.status, 'NULL') AS status,
       count(*) - count(o.reject_reason) AS clean_orders,
       coalesce(sum(amount) FILTER (o.reject_reason IS NULL AND isfinite(amount)), 0) AS clean_amount,
       count(o.reject_reason) AS quarantined_orders,
       coalesce(sum(abs(amount)) FILTER (o.reject_reason IS NOT NULL AND isfinite(amount)), 0)
           AS quarantined_amount
FROM ingest_orders o LEFT JOIN listed_customers USING (ingest_date, customer_id)
GROUP BY ALL
