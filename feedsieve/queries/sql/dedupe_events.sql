SELECT * EXCLUDE (event_time, claimed_date) FROM clean_events
