SELECT * EXCLUDE (event_time, claimed_date, place, completeness) FROM tagged_events WHERE place = 1
