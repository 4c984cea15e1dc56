WITH kept AS (
    SELECT 'customers' AS feed, customer_id AS record_id, * FROM customers_stored
    UNION ALL BY NAME SELECT 'events' AS feed, event_id AS record_id, * FROM events_stored
    UNION ALL BY NAME SELECT 'orders' AS feed, order_id AS record_id, * FROM orders_stored
), grid AS (
    SELECT ingest_date, unnest(['customers', 'events', 'orders']) AS feed
    FROM (SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
          FROM (SELECT ingest_date FROM kept UNION SELECT ingest_date FROM daily_stored
                UNION SELECT ingest_date FROM hourly_stored UNION SELECT ingest_date FROM reports_stored))
), counted AS (
    SELECT ingest_date, feed, count(row_no) AS total, count(reject_reason) AS quarantine,
           total - quarantine AS clean, count(*) FILTER (copies > 1) AS repeated_rows,
           count(DISTINCT customer_id) FILTER (good) AS active,
           total - count(coalesce(event_time_utc, order_time_utc)) AS untimed,
           quantile_cont(coalesce(duration_ms, amount), [0.5, 0.95]) FILTER (good) AS ranks,
           histogram(coalesce(event_type, 'NULL')) FILTER (good) AS kinds,
           histogram(coalesce(platform, 'NULL')) FILTER (good) AS platforms,
           histogram(coalesce(status, 'NULL')) FILTER (good) AS statuses,
           histogram(reject_reason) AS reasons
    FROM grid LEFT JOIN (
        SELECT *, reject_reason IS NULL AS good,
               count(*) OVER (PARTITION BY ingest_date, feed, record_id) AS copies
        FROM kept) USING (ingest_date, feed)
    GROUP BY ingest_date, feed
), stated AS (
    SELECT * FROM counted
    LEFT JOIN (SELECT ingest_date, count(*) AS n_metrics, any_value(to_json(d)) AS said
               FROM daily_stored AS d GROUP BY ALL) USING (ingest_date)
    LEFT JOIN (SELECT ingest_date, count(*) AS n_reports, any_value(try_cast(document AS JSON)) AS report
               FROM reports_stored GROUP BY ALL) USING (ingest_date)
), compared AS (
    SELECT *,
        [figure[1] FOR figure IN
            [(feed || '_total', total), (feed || '_clean', clean), (feed || '_quarantine', quarantine),
             ('quarantine_rate_' || feed, quarantine / greatest(total, 1)),
             ('active_customers_' || feed, active),
             ('invalid_' || feed[:-2] || '_timestamp_rate', untimed / greatest(total, 1)),
             (if(feed = 'events', 'duration_ms', 'amount') || '_p50', coalesce(ranks[1], 0)),
             (if(feed = 'events', 'duration_ms', 'amount') || '_p95', coalesce(ranks[2], 0))
            ][:if(feed = 'customers', 4, 8)]
         IF (abs((said ->> figure[1])::DOUBLE - figure[2]) <= 1e-6 * abs(figure[2])) IS NOT TRUE]
        || [figure[1] FOR figure IN
            [('events_by_event_type', kinds), ('events_by_platform', platforms), ('orders_by_status', statuses)]
         IF starts_with(figure[1], feed) AND
            list_sort([(e.category, e.row_count) FOR e IN (said -> figure[1])::STRUCT(category VARCHAR, row_count BIGINT)[]])
            IS DISTINCT FROM list_sort([(e.key, e.value::BIGINT) FOR e IN coalesce(map_entries(figure[2]), [])])]
        AS wrong,
        [(report -> feed -> name)::VARCHAR FOR name IN ['total', 'clean', 'quarantine']]
            = [total, clean, quarantine]::VARCHAR[]
        AND list_sort([(e.key, e.value::VARCHAR) FOR e IN
                       map_entries(try_cast(report -> feed -> 'by_reason' AS MAP(VARCHAR, JSON)))])
            = list_sort([(e.key, e.value::VARCHAR) FOR e IN coalesce(map_entries(reasons), [])]) AS report_agrees
    FROM stated
), hours AS (
    SELECT ingest_date, count(*) FILTER (n > 1 OR coalesce(said, 0) <> coalesce(events, 0)) AS n_wrong
    FROM (SELECT ingest_date, floor(epoch(event_time_utc) / 3600) * 3600 AS hour, count(*) AS events
          FROM events_stored WHERE reject_reason IS NULL AND event_time_utc IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT ingest_date, epoch(hour_utc) AS hour, count(*) AS n, max(event_count) AS said
               FROM hourly_stored GROUP BY ALL) USING (ingest_date, hour)
    GROUP BY ALL
)
SELECT ingest_date, feed, clean, quarantine, repeated_rows,
       CASE WHEN n_metrics IS NULL THEN 'missing' WHEN n_metrics > 1 THEN 'repeated'
            WHEN len(wrong) > 0 THEN 'differs' ELSE 'ok' END AS metrics_state,
       CASE WHEN metrics_state = 'differs' THEN array_to_string(list_sort(wrong), ',') END AS wrong_metrics,
       CASE WHEN n_reports IS NULL THEN 'missing' WHEN n_reports > 1 THEN 'repeated'
            WHEN json_type(report) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN report_agrees THEN 'ok' ELSE 'differs' END AS report_state,
       CASE WHEN feed = 'events' THEN coalesce(n_wrong, 0) END AS wrong_hours,
       metrics_state = 'ok' AND report_state = 'ok' AND repeated_rows + coalesce(wrong_hours, 0) = 0 AS consistent
FROM compared LEFT JOIN hours USING (ingest_date)
