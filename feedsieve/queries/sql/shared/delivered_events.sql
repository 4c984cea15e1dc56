-- First and second deliveries standardized, with each row's place among the copies of its id.
SELECT *, row_number() OVER (
           PARTITION BY resent, ingest_date, event_id
           ORDER BY completeness DESC, event_time_utc DESC NULLS LAST, arrival_no DESC) AS place
FROM (SELECT *, [event_time_utc IS NOT NULL, customer_id IS NOT NULL,
                 coalesce(event_type, '') NOT IN (FROM placeholders), platform IS NOT NULL,
                 coalesce(lower(session_id), '') NOT IN (FROM placeholders),
                 duration_ms IS NOT NULL] AS completeness
      FROM (SELECT resent, arrival_no, ingest_date, trim(event_id, (FROM white_space)) AS event_id,
                   nullif(regexp_extract(lower(customer_id), 'c[0-9]{5}'), '') AS customer_id,
                   t.time_utc AS event_time_utc,
                   lower(trim(event_type, (FROM white_space))) AS event_type, k.canonical AS platform,
                   trim(session_id, (FROM white_space)) AS session_id, n.number AS duration_ms,
                   event_time, claimed_date
            FROM delivered_event_cells c
            LEFT JOIN time_readings t ON t.cell = c.event_time
            LEFT JOIN number_readings n ON n.cell = c.duration_ms
            LEFT JOIN category_readings k ON k.field = 'platform' AND k.cell = c.platform))
