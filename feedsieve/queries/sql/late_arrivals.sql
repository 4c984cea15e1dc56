SELECT *, row_count / sum(row_count) OVER (PARTITION BY ingest_date, feed) AS share
FROM (SELECT ingest_date, feed, (ingest_date - time_utc::DATE)::INTEGER AS lag_days, count(*) AS row_count
      FROM judged_rows WHERE feed <> 'customers' AND reject_reason IS NULL GROUP BY ALL)
