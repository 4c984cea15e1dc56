SELECT measure, segment, coalesce(ingest_date::VARCHAR, 'all') AS period, count(*) AS value_count,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
FROM finite_values GROUP BY GROUPING SETS ((measure, segment, ingest_date), (measure, segment))
