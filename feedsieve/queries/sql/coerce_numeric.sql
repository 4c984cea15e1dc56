SELECT field, arrival_no, number
FROM (SELECT 'duration_ms' AS field, arrival_no, duration_ms AS cell FROM event_cells
      UNION ALL SELECT 'amount', arrival_no, amount FROM order_cells)
LEFT JOIN number_readings USING (cell)
