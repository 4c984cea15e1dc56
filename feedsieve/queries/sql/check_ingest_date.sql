WITH claims AS (
    SELECT * REPLACE (trim(claimed_date, (FROM white_space)) AS claimed_date) FROM judged_rows
), still_clean AS (
    SELECT ingest_date, customer_id, true AS listed FROM claims
    WHERE feed = 'customers' AND reject_reason IS NULL AND claimed_date = ingest_date::VARCHAR
), checked AS (
    SELECT feed, arrival_no, ingest_date, claimed_date, concat_ws('|',
        nullif(regexp_replace(reject_reason, '\|?orphan_customer_id', ''), ''),
        CASE WHEN feed <> 'customers' AND customer_id IS NOT NULL AND listed IS NULL
             THEN 'orphan_customer_id' END,
        CASE WHEN feed = 'customers' AND coalesce(lower(claimed_date), '') IN (FROM placeholders)
             THEN 'missing_ingest_date'
             WHEN claimed_date IS DISTINCT FROM ingest_date::VARCHAR THEN 'ingest_date_mismatch' END
        ) AS reject_reason
    FROM claims LEFT JOIN still_clean USING (ingest_date, customer_id)
)
SELECT * FROM checked WHERE reject_reason <> ''
