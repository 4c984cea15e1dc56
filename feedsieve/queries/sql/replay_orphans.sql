SELECT f.feed, f.arrival_no, f.ingest_date, f.customer_id,
       coalesce(earlier.ingest_date, later.ingest_date) AS matched_day,
       coalesce(earlier.country, later.country) AS country, matched_day IS NOT NULL AS released
FROM judged_rows f
ASOF LEFT JOIN listed_customers earlier
  ON earlier.customer_id = f.customer_id AND earlier.ingest_date < f.ingest_date
ASOF LEFT JOIN listed_customers later
  ON later.customer_id = f.customer_id AND later.ingest_date > f.ingest_date
WHERE f.reject_reason = 'orphan_customer_id'
