-- The columns that each feed is expected to have, in order.
SELECT * FROM (VALUES
    ('customers', ['customer_id', 'email', 'created_at', 'country', 'status', 'ingest_date']),
    ('events', ['event_id', 'customer_id', 'event_time', 'event_type', 'platform', 'session_id',
                'duration_ms', 'ingest_date']),
    ('orders', ['order_id', 'customer_id', 'order_time', 'amount', 'currency', 'status', 'ingest_date'])
) AS layouts(feed, expected)
