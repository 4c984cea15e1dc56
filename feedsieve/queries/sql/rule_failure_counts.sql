SELECT ingest_date, feed, rule, count(*) AS failures,
       count(*) FILTER (rule = reject_reason) AS sole_failures, count(*) / total AS failure_rate,
       (rank() OVER (PARTITION BY ingest_date, feed ORDER BY count(*) DESC))::INTEGER AS failure_rank
FROM (SELECT *, unnest(string_split(reject_reason, '|')) AS rule FROM judged_rows)
JOIN volume_counts USING (ingest_date, feed)
GROUP BY ingest_date, feed, rule, total
