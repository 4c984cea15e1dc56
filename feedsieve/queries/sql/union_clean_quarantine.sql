SELECT feed, arrival_no, ingest_date, record_id, reject_reason FROM judged_rows
