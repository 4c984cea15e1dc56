SELECT ingest_date, feed, file_id, coalesce(fields, []) AS header, expected,
       coalesce(records, 0) AS records, coalesce(malformed_records, 0) AS malformed_records
FROM (SELECT DISTINCT partition_date AS ingest_date, feed, file_id FROM feed_lines)
JOIN feed_layouts USING (feed)
LEFT JOIN (FROM parsed_lines WHERE record_no = 0) USING (ingest_date, feed, file_id)
LEFT JOIN (SELECT ingest_date, feed, file_id, count(*) AS records,
                  count(*) FILTER (malformed) AS malformed_records
           FROM parsed_records GROUP BY ALL) USING (ingest_date, feed, file_id)
