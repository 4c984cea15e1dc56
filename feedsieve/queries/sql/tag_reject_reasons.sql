SELECT feed, arrival_no, ingest_date, reject_reason FROM tagged_rows
