WITH RECURSIVE counts AS (
    SELECT platform, ingest_date, hour_of_day::INTEGER AS hour_of_day, count(arrival_no) AS event_count
    FROM (SELECT *, unnest(range(24)) AS hour_of_day
          FROM (SELECT ingest_date, unnest(['ios', 'android', 'web']) AS platform FROM event_calendar))
    LEFT JOIN (SELECT *, hour(event_time_utc) AS hour_of_day FROM good_events
               WHERE event_time_utc::DATE = ingest_date) USING (ingest_date, platform, hour_of_day)
    GROUP BY ALL
), polished AS (
    SELECT *, ln(event_count + 1) AS rest, 0 AS step FROM counts
    UNION ALL
    SELECT platform, ingest_date, hour_of_day, event_count,
           rest - median(rest) OVER (
               PARTITION BY platform, if(step % 2 = 0, ingest_date::VARCHAR, hour_of_day::VARCHAR)),
           step + 1
    FROM polished WHERE step < 20
)
SELECT platform, ingest_date, hour_of_day, event_count, exp(rest) AS ratio FROM polished WHERE step = 20
