SELECT feed, grain, period_start, count(DISTINCT ingest_date) AS days, count(*) AS total,
       count(reject_reason) AS quarantine, quarantine / total AS quarantine_rate,
       count(DISTINCT customer_id) FILTER (reject_reason IS NULL) AS active_customers
FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain,
             unnest([date_trunc('week', ingest_date)::DATE, date_trunc('month', ingest_date)::DATE,
                     first_day]) AS period_start
      FROM (SELECT *, min(ingest_date) OVER (PARTITION BY feed) AS first_day FROM judged_rows))
GROUP BY feed, grain, period_start
