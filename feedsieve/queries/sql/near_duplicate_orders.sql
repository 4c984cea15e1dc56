WITH paid AS (
    FROM good_orders WHERE status = 'paid'
    QUALIFY ingest_date = min(ingest_date) OVER (PARTITION BY order_id)
)
SELECT order_id, lag(order_id) OVER charges AS previous_order_id, customer_id, currency, amount,
       (epoch_us(order_time_utc) - lag(epoch_us(order_time_utc)) OVER charges) // 1000 AS gap_ms
FROM paid
WINDOW charges AS (PARTITION BY customer_id, currency, amount ORDER BY order_time_utc, order_id)
QUALIFY order_time_utc <= lag(order_time_utc) OVER charges + INTERVAL 60 SECOND
