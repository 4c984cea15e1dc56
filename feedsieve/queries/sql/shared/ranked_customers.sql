SELECT *, row_number() OVER (
           PARTITION BY ingest_date, customer_id
           ORDER BY created_at_utc DESC NULLS LAST, email_valid DESC, arrival_no DESC) AS place
FROM standard_customers
