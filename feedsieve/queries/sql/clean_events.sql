SELECT * EXCLUDE (place, completeness) FROM ranked_events WHERE place = 1
