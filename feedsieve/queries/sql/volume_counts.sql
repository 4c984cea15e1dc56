SELECT ingest_date, feed, count(arrival_no) AS total, total - count(reject_reason) AS clean,
       count(reject_reason) AS quarantine
FROM feed_days LEFT JOIN judged_rows USING (ingest_date, feed) GROUP BY ingest_date, feed
