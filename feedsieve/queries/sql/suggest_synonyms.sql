WITH unknown AS (
    SELECT field, spelling, count(*) AS row_count,
           min(ingest_date) AS first_day, max(ingest_date) AS last_day
    FROM category_cells JOIN category_readings USING (field, cell)
    WHERE canonical IS NULL AND spelling NOT IN (FROM placeholders)
    GROUP BY field, spelling
)
SELECT u.*, score, CASE WHEN score >= 0.8 THEN k.canonical END AS suggestion
FROM unknown u
JOIN known_spellings k ON k.field = u.field
JOIN similarities s ON s.spelling = u.spelling AND s.label = k.spelling
QUALIFY row_number() OVER (PARTITION BY u.field, u.spelling ORDER BY score DESC, k.canonical) = 1
