SELECT ingest_date, feed, count(*) AS total, total - count(reject_reason) AS clean,
       count(reject_reason) AS quarantine, quarantine / total AS quarantine_rate,
       (total - count(time_utc)) / total AS invalid_time_rate,
       count(DISTINCT reject_reason) AS distinct_reasons,
       count(DISTINCT customer_id) FILTER (reject_reason IS NULL) AS active_customers
FROM judged_rows GROUP BY ingest_date, feed
