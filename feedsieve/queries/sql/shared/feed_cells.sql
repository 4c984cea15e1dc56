-- What the raw rows of all feeds have in common.
SELECT 'customers' AS feed, arrival_no, ingest_date, claimed_date, customer_id,
       customer_id AS record_id, created_at AS time_text
FROM customer_cells
UNION ALL SELECT 'events', arrival_no, ingest_date, claimed_date, customer_id, event_id, event_time
FROM event_cells
UNION ALL SELECT 'orders', arrival_no, ingest_date, claimed_date, customer_id, order_id, order_time
FROM order_cells
