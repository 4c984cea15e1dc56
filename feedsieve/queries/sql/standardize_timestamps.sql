SELECT feed, arrival_no, time_utc FROM feed_cells LEFT JOIN time_readings ON cell = time_text
