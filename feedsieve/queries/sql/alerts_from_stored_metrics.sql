WITH days AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM (SELECT ingest_date FROM daily_history UNION SELECT ingest_date FROM hourly_history)
), hours AS (
    SELECT ingest_date, 'missing_hour_coverage' AS flag_type,
           if(count(hour_utc) = 0, 'high', 'medium') AS severity,
           count(hour_utc) FILTER (coalesce(event_count, 0) = 0) AS zero_hours,
           greatest(24 - count(DISTINCT hour_utc), 0) AS missing_hours
    FROM days LEFT JOIN hourly_history USING (ingest_date) GROUP BY ingest_date
), volumes AS (
    SELECT ingest_date, 'volume_drop_vs_trailing_median' AS flag_type, 'high' AS severity,
           count(*) OVER earlier AS trailing_days_used,
           median(events_clean::DOUBLE) OVER earlier AS trailing_median,
           (trailing_median - events_clean) / trailing_median AS drop_ratio
    FROM daily_history
    WINDOW earlier AS (ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM hours WHERE zero_hours + missing_hours > 4
UNION ALL BY NAME SELECT * FROM volumes WHERE trailing_median > 0 AND drop_ratio > 0.5
