SELECT feed, arrival_no, ingest_date, claimed_date FROM feed_cells
