SELECT feed, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (lower(stripped) IN (FROM placeholders)), 0)::BIGINT AS placeholders,
       coalesce(sum(n) FILTER (stripped <> cell), 0)::BIGINT AS padded,
       count(cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT feed, unnest(expected) AS column_name FROM feed_layouts)
LEFT JOIN (SELECT feed, column_name, cell, trim(cell, (FROM white_space)) AS stripped, count(*) AS n
           FROM named_cells GROUP BY feed, column_name, cell) USING (feed, column_name)
GROUP BY feed, column_name
