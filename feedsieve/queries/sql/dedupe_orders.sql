SELECT * EXCLUDE (order_time, claimed_date) FROM clean_orders
