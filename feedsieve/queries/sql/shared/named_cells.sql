-- One row per raw cell.
SELECT feed, arrival_no, unnest(expected) AS column_name, unnest(cells) AS cell,
       generate_subscripts(expected, 1) AS column_no
FROM (SELECT 'customers' AS feed, arrival_no,
             [customer_id, email, created_at, country, status, claimed_date] AS cells
      FROM customer_cells
      UNION ALL
      SELECT 'events', arrival_no,
             [event_id, customer_id, event_time, event_type, platform, session_id, duration_ms,
              claimed_date]
      FROM event_cells
      UNION ALL
      SELECT 'orders', arrival_no,
             [order_id, customer_id, order_time, amount, currency, status, claimed_date]
      FROM order_cells)
JOIN feed_layouts USING (feed)
