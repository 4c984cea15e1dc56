SELECT ingest_date, max(orphan_rate) FILTER (feed = 'events') AS events,
       max(orphan_rate) FILTER (feed = 'orders') AS orders
FROM orphan_rates GROUP BY ingest_date
