SELECT feed, ingest_date, raw_rows AS total, row_duplicates AS duplicates,
       row_duplicate_rate AS duplicate_rate
FROM duplicate_rates WHERE feed <> 'customers'
