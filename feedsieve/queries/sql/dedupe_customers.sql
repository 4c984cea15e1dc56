SELECT * EXCLUDE (created_at, claimed_date) FROM clean_customers
