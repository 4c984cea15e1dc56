WITH pooled AS (
    SELECT d.ingest_date, d.breakdown, b.category,
           coalesce(sum(row_count) FILTER (b.ingest_date = d.ingest_date), 0) AS today,
           coalesce(sum(row_count) FILTER (b.ingest_date < d.ingest_date), 0) AS earlier
    FROM (SELECT DISTINCT ingest_date, breakdown FROM category_breakdowns) d
    JOIN category_breakdowns b
      ON b.breakdown = d.breakdown AND b.ingest_date BETWEEN d.ingest_date - 7 AND d.ingest_date
    GROUP BY d.ingest_date, d.breakdown, b.category
)
SELECT ingest_date, breakdown, day_rows, baseline_rows,
       sum(abs(today / day_rows - earlier / baseline_rows)) / 2 AS distance,
       count(*) FILTER (earlier = 0) AS new_categories
FROM (SELECT *, (sum(today) OVER mix)::BIGINT AS day_rows, (sum(earlier) OVER mix)::BIGINT AS baseline_rows
      FROM pooled WINDOW mix AS (PARTITION BY ingest_date, breakdown))
WHERE baseline_rows > 0 GROUP BY ingest_date, breakdown, day_rows, baseline_rows
