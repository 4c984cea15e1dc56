WITH days AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM landed_files
), totals AS (
    SELECT ingest_date, feed, count(file_id) AS files, coalesce(sum(records), 0)::BIGINT AS records,
           coalesce(sum(malformed_records), 0)::BIGINT AS malformed_records, any_value(expected) AS names,
           flatten(list([name FOR name IN expected[:-2] IF NOT list_contains(header, name)])) AS lacking
    FROM (SELECT ingest_date, unnest(['customers', 'events', 'orders']) AS feed FROM days)
    LEFT JOIN landed_files USING (ingest_date, feed)
    GROUP BY ingest_date, feed
)
SELECT * EXCLUDE (names, lacking),
       coalesce(array_to_string([name FOR name IN names IF list_contains(lacking, name)], ','), '')
           AS missing_columns,
       CASE WHEN files = 0 THEN 'missing_file' WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN malformed_records > 0 THEN 'malformed' WHEN records = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM totals
