WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, lower(email) AS email FROM listed_customers
), linking AS (
    FROM uses QUALIFY count(*) OVER (PARTITION BY email) <= 5
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN linking a ON a.customer_id = r.reached JOIN linking b ON b.email = a.email
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size, emails
FROM reach JOIN (SELECT customer_id, count(*) AS emails FROM uses GROUP BY ALL) USING (customer_id)
GROUP BY customer_id, emails
