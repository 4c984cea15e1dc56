-- Every standardized row with its verdict, before dedupe.
SELECT o.*, nullif(concat_ws('|',
    CASE WHEN coalesce(lower(order_id), '') IN (FROM placeholders) THEN 'missing_order_id' END,
    CASE WHEN o.customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN order_time_utc IS NULL THEN 'invalid_order_time' END,
    CASE WHEN currency IS NULL THEN 'unknown_currency' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' WHEN amount < 0 THEN 'negative_amount' END,
    CASE WHEN o.status = 'paid' AND amount <= 0 THEN 'paid_requires_positive_amount'
         WHEN o.status = 'failed' AND amount > 0 THEN 'failed_should_not_have_positive_amount'
         WHEN o.status IN ('refunded', 'chargeback') AND amount <= 0
         THEN 'refund_requires_positive_amount' END,
    CASE WHEN o.status IS NULL THEN 'missing_status' END,
    CASE WHEN o.customer_id IS NOT NULL AND c.arrival_no IS NULL THEN 'orphan_customer_id' END
    ), '') AS reject_reason
FROM ranked_orders o LEFT JOIN listed_customers c USING (ingest_date, customer_id)
