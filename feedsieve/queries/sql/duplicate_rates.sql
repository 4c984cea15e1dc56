SELECT ingest_date, feed, count(arrival_no) AS raw_rows,
       count(*) FILTER (same_id > 1) AS id_duplicates,
       count(*) FILTER (same_id > 1 AND record_id <> '') AS keyed_duplicates,
       count(*) FILTER (same_row > 1) AS row_duplicates,
       id_duplicates / greatest(raw_rows, 1) AS id_duplicate_rate,
       row_duplicates / greatest(raw_rows, 1) AS row_duplicate_rate
FROM feed_days
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY feed, ingest_date, record_id) AS same_id,
                  count(*) OVER (PARTITION BY feed, ingest_date, content, number) AS same_row
           FROM tagged_rows) USING (ingest_date, feed)
GROUP BY ingest_date, feed
