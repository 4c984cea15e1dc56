SELECT feed, max(arrival_no) AS arrival_no, ingest_date, record_id, count(*) AS copies
FROM tagged_rows WHERE feed <> 'customers'
GROUP BY feed, ingest_date, record_id, content, number
