SELECT ingest_date, breakdown, category, count(*) AS row_count
FROM (SELECT ingest_date, 'events_by_event_type' AS breakdown, event_type AS category FROM good_events
      UNION ALL SELECT ingest_date, 'events_by_platform', platform FROM good_events
      UNION ALL SELECT ingest_date, 'orders_by_status', status FROM good_orders)
GROUP BY ALL
