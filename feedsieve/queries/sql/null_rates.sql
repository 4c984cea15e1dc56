WITH cells AS (
    SELECT ingest_date, unnest(['email', 'country', 'created_at_utc']) AS column_name,
           unnest([email IS NULL, country IS NULL, created_at_utc IS NULL]) AS is_null
    FROM dedupe_customers
    UNION ALL SELECT ingest_date, 'event_time_utc', event_time_utc IS NULL FROM dedupe_events
    UNION ALL
    SELECT ingest_date, unnest(['amount', 'currency', 'order_time_utc']),
           unnest([amount IS NULL, currency IS NULL, order_time_utc IS NULL])
    FROM dedupe_orders
), wanted AS (
    SELECT *, unnest(CASE feed WHEN 'customers' THEN ['email', 'country', 'created_at_utc']
                               WHEN 'events' THEN ['event_time_utc']
                               ELSE ['amount', 'currency', 'order_time_utc'] END) AS column_name
    FROM feed_days
)
SELECT ingest_date, feed, column_name, count(is_null) AS total,
       count(*) FILTER (is_null) AS null_count, null_count / greatest(total, 1) AS null_rate
FROM wanted LEFT JOIN cells USING (ingest_date, column_name)
GROUP BY ingest_date, feed, column_name
