SELECT feed, arrival_no, ingest_date,
       if(reject_reason IS NULL, 'clean', 'quarantine') AS destination, reject_reason
FROM judged_rows
