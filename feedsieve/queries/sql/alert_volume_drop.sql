SELECT ingest_date, events_clean, trailing_days_used, trailing_median, drop_ratio
FROM detect_partial_load WHERE volume_drop
