SELECT feed, arrival_no, ingest_date, record_id, customer_id, time_utc, claimed_date, reject_reason
FROM tagged_rows WHERE place = 1
