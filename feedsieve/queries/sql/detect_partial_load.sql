SELECT ingest_date, hours_present, greatest(24 - hours_present, 0) AS missing_hours,
       CASE WHEN hours_present = 0 THEN 'high' WHEN missing_hours > 4 THEN 'medium' END
           AS coverage_severity,
       events_clean, trailing_days_used, t.trailing_median,
       CASE WHEN t.trailing_median > 0
            THEN (t.trailing_median - events_clean) / t.trailing_median END AS drop_ratio,
       coalesce(drop_ratio > 0.5, false) AS volume_drop
FROM event_calendar JOIN day_volumes USING (ingest_date)
JOIN trailing_median t USING (ingest_date, events_clean)
