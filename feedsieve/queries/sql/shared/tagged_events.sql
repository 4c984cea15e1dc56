-- Every standardized row with its verdict, before dedupe.
SELECT e.*, nullif(concat_ws('|',
    CASE WHEN coalesce(lower(event_id), '') IN (FROM placeholders) THEN 'missing_event_id' END,
    CASE WHEN e.customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN coalesce(event_type, '') IN (FROM placeholders) THEN 'missing_event_type' END,
    CASE WHEN platform IS NULL THEN 'missing_platform' END,
    CASE WHEN event_time_utc IS NULL THEN 'invalid_event_time' END,
    CASE WHEN duration_ms < 0 THEN 'negative_duration' END,
    CASE WHEN duration_ms > 86400000 THEN 'duration_exceeds_max' END,
    CASE WHEN e.customer_id IS NOT NULL AND c.arrival_no IS NULL THEN 'orphan_customer_id' END
    ), '') AS reject_reason
FROM ranked_events e LEFT JOIN listed_customers c USING (ingest_date, customer_id)
