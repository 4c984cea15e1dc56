SELECT * EXCLUDE (resent) FROM delivered_events WHERE NOT resent
