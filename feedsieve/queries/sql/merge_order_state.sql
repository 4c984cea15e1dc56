SELECT order_id, customer_id, order_time_utc, amount, currency, status,
       arg_min(status, ingest_date) OVER same_order AS first_status,
       min(ingest_date) OVER same_order AS first_day, ingest_date AS last_day
FROM good_orders WINDOW same_order AS (PARTITION BY order_id)
QUALIFY ingest_date = max(ingest_date) OVER same_order
