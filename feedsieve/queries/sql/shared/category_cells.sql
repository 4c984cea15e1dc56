SELECT 'country' AS field, arrival_no, ingest_date, country AS cell FROM customer_cells
UNION ALL SELECT 'platform', arrival_no, ingest_date, platform FROM event_cells
UNION ALL SELECT 'currency', arrival_no, ingest_date, currency FROM order_cells
UNION ALL SELECT 'order_status', arrival_no, ingest_date, status FROM order_cells
