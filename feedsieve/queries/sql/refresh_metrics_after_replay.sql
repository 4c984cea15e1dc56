WITH replayed AS (
    SELECT ingest_date, feed, count(*) FILTER (passes) AS clean, count(*) - clean AS quarantine,
           count(DISTINCT customer_id) FILTER (passes) AS active,
           count(*) FILTER (released) / nullif(clean, 0) AS released_share
    FROM (SELECT j.*, released, reject_reason IS NULL OR released AS passes
          FROM judged_rows j LEFT JOIN replay_orphans USING (feed, arrival_no))
    GROUP BY ingest_date, feed
)
SELECT ingest_date,
       coalesce(e.clean, 0) AS events_clean, coalesce(e.quarantine, 0) AS events_quarantine,
       coalesce(e.active, 0) AS active_customers_events,
       coalesce(e.released_share, 0) AS orphan_customer_rate_events,
       coalesce(o.clean, 0) AS orders_clean, coalesce(o.quarantine, 0) AS orders_quarantine,
       coalesce(o.active, 0) AS active_customers_orders,
       coalesce(o.released_share, 0) AS orphan_customer_rate_orders,
       orphan_customer_rate_events + orphan_customer_rate_orders > 0 AS refreshed
FROM calendar
LEFT JOIN (FROM replayed WHERE feed = 'events') e USING (ingest_date)
LEFT JOIN (FROM replayed WHERE feed = 'orders') o USING (ingest_date)
