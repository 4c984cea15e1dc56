SELECT event_id, arrival_no, ingest_date, customer_id, event_time_utc,
       event_time_utc::DATE AS event_date, deliveries, first_day
FROM single_events
