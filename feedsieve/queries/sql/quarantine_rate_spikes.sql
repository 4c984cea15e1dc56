SELECT ingest_date, feed, quarantine_rate,
       median(quarantine_rate) OVER (
           PARTITION BY feed ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS trailing_median,
       coalesce(quarantine_rate > 1.5::DOUBLE * trailing_median, false) AS spike, top_rule
FROM rebuild_metrics_from_outputs
LEFT JOIN (SELECT ingest_date, feed, min(rule) AS top_rule FROM rule_failure_counts
           WHERE failure_rank = 1 GROUP BY ALL) USING (ingest_date, feed)
