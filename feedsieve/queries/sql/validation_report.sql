SELECT ingest_date, feed, 'rows' AS section, unnest(['total', 'clean', 'quarantine']) AS entry,
       unnest([total, clean, quarantine]) AS row_count
FROM volume_counts
UNION ALL SELECT ingest_date, feed, 'by_reason', reject_reason, row_count FROM reject_reason_counts
UNION ALL
SELECT ingest_date, feed, 'duplicates',
       unnest(CASE feed WHEN 'events' THEN ['full_row', 'event_id']
                        WHEN 'orders' THEN ['full_row', 'order_id']
                        ELSE ['full_row_dupes_rows_involved', 'customer_id_dupes_rows_involved'] END), 0
FROM feed_days
