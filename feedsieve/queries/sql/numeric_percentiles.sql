SELECT ingest_date, measure, count(value) AS value_count,
       coalesce(quantile_cont(value, 0.5), 0) AS p50, coalesce(quantile_cont(value, 0.95), 0) AS p95
FROM (SELECT ingest_date, unnest(['duration_ms', 'amount']) AS measure FROM calendar)
LEFT JOIN (SELECT ingest_date, 'duration_ms' AS measure, duration_ms AS value FROM good_events
           UNION ALL SELECT ingest_date, 'amount', amount FROM good_orders)
USING (ingest_date, measure)
GROUP BY ALL
