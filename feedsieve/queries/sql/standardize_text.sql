SELECT *, coalesce(lower(text_value), '') IN (FROM placeholders) AS is_missing
FROM (SELECT field, arrival_no, trim(cell, (FROM white_space)) AS text_value
      FROM (SELECT 'email' AS field, arrival_no, email AS cell FROM customer_cells
            UNION ALL SELECT 'event_id', arrival_no, event_id FROM event_cells
            UNION ALL SELECT 'event_type', arrival_no, lower(event_type) FROM event_cells
            UNION ALL SELECT 'session_id', arrival_no, session_id FROM event_cells
            UNION ALL SELECT 'order_id', arrival_no, order_id FROM order_cells))
