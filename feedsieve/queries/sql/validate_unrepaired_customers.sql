SELECT arrival_no, ingest_date, nullif(concat_ws('|',
    CASE WHEN id IN (FROM placeholders) THEN 'missing_customer_id'
         WHEN NOT regexp_full_match(id, 'c[0-9]{5}') THEN 'invalid_customer_id' END,
    CASE WHEN in_any_year IS NULL THEN 'missing_created_at'
         WHEN time_utc IS NULL THEN 'created_at_out_of_range' END,
    CASE WHEN coalesce(lower(e.email), '') IN (FROM placeholders) THEN 'missing_email'
         WHEN NOT email_valid THEN 'invalid_email' END,
    CASE WHEN coalesce(status, '') NOT IN ('active', 'inactive', 'banned') THEN 'invalid_status' END,
    CASE WHEN country IS NULL THEN 'invalid_country' END,
    CASE WHEN claim IN (FROM placeholders) THEN 'missing_ingest_date'
         WHEN claim <> ingest_date::VARCHAR THEN 'ingest_date_mismatch' END), '') AS reject_reason
FROM (SELECT *, coalesce(lower(trim(customer_id, (FROM white_space))), '') AS id,
             coalesce(lower(trim(claimed_date, (FROM white_space))), '') AS claim
      FROM customer_cells)
JOIN flag_valid_email e USING (arrival_no)
LEFT JOIN time_readings ON cell = created_at
