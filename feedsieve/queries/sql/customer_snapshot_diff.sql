WITH listed AS (
    SELECT *, reject_reason IS NULL AS clean FROM ingest_customers WHERE customer_id IS NOT NULL
), days AS (
    SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_day
    FROM (SELECT DISTINCT ingest_date FROM listed)
), compared AS (
    SELECT k.*, b.clean AS was_clean, n.clean AS is_clean,
           CASE WHEN b.clean AND n.clean THEN nullif(concat_ws(',',
               CASE WHEN lower(b.email) <> lower(n.email) THEN 'email' END,
               CASE WHEN b.country <> n.country THEN 'country' END,
               CASE WHEN b.status <> n.status THEN 'status' END), '') END AS changed_columns
    FROM (SELECT DISTINCT d.ingest_date, customer_id, previous_day
          FROM days d JOIN listed l ON l.ingest_date BETWEEN previous_day AND d.ingest_date) k
    LEFT JOIN listed b ON b.customer_id = k.customer_id AND b.ingest_date = k.previous_day
    LEFT JOIN listed n ON n.customer_id = k.customer_id AND n.ingest_date = k.ingest_date
)
SELECT ingest_date, customer_id, previous_day,
       CASE WHEN was_clean IS NULL THEN 'appeared' WHEN is_clean IS NULL THEN 'disappeared'
            WHEN was_clean > is_clean THEN 'quarantined' WHEN was_clean < is_clean THEN 'recovered'
            WHEN changed_columns IS NOT NULL THEN 'changed' END AS change_type,
       changed_columns
FROM compared WHERE change_type IS NOT NULL
