SELECT ingest_date, feed, row_duplicates, keyed_duplicates FROM duplicate_rates
