SELECT * FROM (
    SELECT ingest_date, 'duration_ms' AS measure, platform AS segment, event_type AS kind,
           duration_ms AS value
    FROM good_events
    UNION ALL SELECT ingest_date, 'amount', currency, currency, amount FROM good_orders)
WHERE isfinite(value)
