SELECT * EXCLUDE (created_at, claimed_date, place) FROM tagged_customers WHERE place = 1
