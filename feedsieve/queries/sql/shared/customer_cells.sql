SELECT arrival_no, partition_date AS ingest_date,
       CASE WHEN COLUMNS(* EXCLUDE (arrival_no, partition_date)) NOT IN (FROM null_tokens)
            THEN COLUMNS(* EXCLUDE (arrival_no, partition_date)) END
FROM (SELECT * RENAME (ingest_date AS claimed_date) FROM customers_raw)
