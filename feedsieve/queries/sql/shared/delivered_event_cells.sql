-- First and second deliveries together.
SELECT resent, arrival_no, partition_date AS ingest_date,
       CASE WHEN COLUMNS(* EXCLUDE (resent, arrival_no, partition_date)) NOT IN (FROM null_tokens)
            THEN COLUMNS(* EXCLUDE (resent, arrival_no, partition_date)) END
FROM (SELECT false AS resent, * RENAME (ingest_date AS claimed_date) FROM events_raw
      UNION ALL SELECT true, * FROM events_resent)
