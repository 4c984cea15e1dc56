SELECT ingest_date, unnest(['customers', 'events', 'orders']) AS feed FROM calendar
