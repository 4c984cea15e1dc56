SELECT * EXCLUDE (resent) FROM delivered_event_cells WHERE NOT resent
