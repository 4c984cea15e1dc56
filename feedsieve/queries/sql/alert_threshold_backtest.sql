WITH days AS (
    SELECT *, list(events_clean) OVER (
               ORDER BY ingest_date DESC ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS earlier
    FROM volume_history
), verdicts AS (
    SELECT missing_hours_threshold, trailing_days, drop_percent,
           24 - hours_present > missing_hours_threshold AS uncovered,
           list_median(earlier[1:trailing_days]::DOUBLE[]) AS usual,
           usual > 0 AND (usual - events_clean) / usual > drop_percent / 100 AS dropped
    FROM (FROM unnest([2, 4, 6]) AS a(missing_hours_threshold), unnest([3, 7, 14]) AS b(trailing_days),
               unnest([25, 50, 75]) AS c(drop_percent))
    LEFT JOIN (FROM event_calendar JOIN days USING (ingest_date)
               JOIN day_volumes USING (ingest_date, events_clean)) ON true
)
SELECT missing_hours_threshold, trailing_days, drop_percent,
       count(*) FILTER (uncovered) AS coverage_days, count(*) FILTER (dropped) AS volume_days,
       count(*) FILTER (uncovered OR dropped) AS flagged_days
FROM verdicts GROUP BY ALL
