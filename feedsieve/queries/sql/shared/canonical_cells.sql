SELECT field, arrival_no, cell, canonical
FROM category_cells LEFT JOIN category_readings USING (field, cell)
