SELECT arrival_no, CASE WHEN score >= 0.8 THEN label END AS status, score
FROM (SELECT arrival_no, lower(trim(status, (FROM white_space))) AS spelling FROM customer_cells)
LEFT JOIN (SELECT *, list_position(['active', 'inactive', 'banned'], label) AS listed
           FROM similarities WHERE listed IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY score DESC, listed) = 1)
USING (spelling)
