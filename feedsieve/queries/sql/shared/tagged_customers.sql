-- Every standardized row with its verdict, before dedupe.
SELECT *, nullif(concat_ws('|',
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN created_at_utc IS NULL THEN 'missing_created_at' END,
    CASE WHEN coalesce(lower(email), '') IN (FROM placeholders) THEN 'missing_email'
         WHEN NOT email_valid THEN 'invalid_email' END,
    CASE WHEN status IS NULL THEN 'invalid_status' END,
    CASE WHEN country IS NULL THEN 'invalid_country' END), '') AS reject_reason
FROM ranked_customers
