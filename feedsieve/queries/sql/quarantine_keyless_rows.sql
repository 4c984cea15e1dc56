SELECT feed, arrival_no, ingest_date, reject_reason, place > 1 AS lost_in_dedupe
FROM tagged_rows WHERE coalesce(lower(record_id), '') IN (FROM placeholders)
