SELECT feed, arrival_no,
       string_agg(column_name, ',' ORDER BY column_no) FILTER (missing) AS missing_columns
FROM (SELECT *, coalesce(lower(trim(cell, (FROM white_space))), '') IN (FROM placeholders) AS missing
      FROM named_cells WHERE column_name <> 'ingest_date')
GROUP BY feed, arrival_no
