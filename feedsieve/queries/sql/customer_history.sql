WITH listed AS (
    SELECT customer_id, lower(email) AS email, country, status, ingest_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY ingest_date) AS seen,
           count(*) OVER (PARTITION BY customer_id) AS ever_seen
    FROM listed_customers
), beginnings AS (
    FROM listed
    QUALIFY lag([email, country, status]) OVER (PARTITION BY customer_id ORDER BY ingest_date)
            IS DISTINCT FROM [email, country, status]
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version, email, country, status,
       ingest_date AS valid_from, lead(ingest_date) OVER in_order AS valid_to,
       coalesce(lead(seen) OVER in_order, ever_seen + 1) - seen AS snapshots
FROM beginnings WINDOW in_order AS (PARTITION BY customer_id ORDER BY ingest_date)
