SELECT ingest_date, customers_total, events_total, orders_total, concat_ws(',',
    CASE WHEN coverage_severity IS NOT NULL THEN 'missing_hour_coverage' END,
    CASE WHEN drop_ratio IS NOT NULL THEN 'volume_drop_vs_trailing_median' END) AS alert_types
FROM daily_metrics JOIN first_run_alerts USING (ingest_date)
