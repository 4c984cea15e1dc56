SELECT * EXCLUDE (place) FROM ranked_customers WHERE place = 1
