SELECT * EXCLUDE (order_time, claimed_date, place, completeness) FROM tagged_orders WHERE place = 1
