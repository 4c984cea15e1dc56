-- The tagged rows of all feeds. `points` are what dedupe compares, and `content` tells copies.
SELECT 'customers' AS feed, arrival_no, ingest_date, customer_id AS record_id, customer_id,
       created_at_utc AS time_utc, claimed_date, place, reject_reason,
       ['has_time', 'later_time', 'valid_email'] AS point_names,
       [(created_at_utc IS NULL)::VARCHAR, created_at_utc::VARCHAR, email_valid::VARCHAR] AS points,
       [customer_id, email, created_at, country, status] AS content, NULL::DOUBLE AS number
FROM tagged_customers
UNION ALL
SELECT 'events', arrival_no, ingest_date, event_id, customer_id, event_time_utc, claimed_date, place,
       reject_reason,
       ['has_time', 'has_customer', 'has_event_type', 'has_platform', 'has_session', 'has_duration',
        'later_time'],
       completeness::VARCHAR[] || [event_time_utc::VARCHAR],
       [event_id, customer_id, event_time, event_type, platform, session_id], duration_ms
FROM tagged_events
UNION ALL
SELECT 'orders', arrival_no, ingest_date, order_id, customer_id, order_time_utc, claimed_date, place,
       reject_reason,
       ['has_time', 'has_customer', 'has_amount', 'has_currency', 'has_status', 'later_time'],
       completeness::VARCHAR[] || [order_time_utc::VARCHAR],
       [order_id, customer_id, order_time, currency, status], amount
FROM tagged_orders
