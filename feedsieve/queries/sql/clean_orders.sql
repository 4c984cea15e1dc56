SELECT * EXCLUDE (place, completeness) FROM ranked_orders WHERE place = 1
