SELECT arrival_no, ingest_date,
       nullif(regexp_extract(lower(customer_id), 'c[0-9]{5}'), '') AS customer_id,
       e.email, e.email_valid, t.time_utc AS created_at_utc, k.canonical AS country, s.status,
       created_at, claimed_date
FROM customer_cells c
JOIN flag_valid_email e USING (arrival_no)
JOIN fuzzy_standardize_status s USING (arrival_no)
LEFT JOIN time_readings t ON t.cell = c.created_at
LEFT JOIN category_readings k ON k.field = 'country' AND k.cell = c.country
