WITH facts AS (FROM judged_rows WHERE feed <> 'customers')
SELECT ingest_date, feed,
       (count(arrival_no) - count(time_utc)) / greatest(count(arrival_no), 1) AS invalid_time_rate
FROM feed_days LEFT JOIN facts USING (ingest_date, feed)
WHERE feed <> 'customers'
  AND ingest_date BETWEEN (SELECT min(ingest_date) FROM facts) AND (SELECT max(ingest_date) FROM facts)
GROUP BY ingest_date, feed
