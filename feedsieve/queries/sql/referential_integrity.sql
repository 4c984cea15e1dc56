SELECT feed, arrival_no, ingest_date, customer_id,
       coalesce(reject_reason LIKE '%orphan_customer_id', false) AS is_orphan
FROM judged_rows WHERE feed <> 'customers'
