SELECT feed, ingest_date, raw_rows AS total, id_duplicates AS duplicates,
       id_duplicate_rate AS duplicate_rate
FROM duplicate_rates WHERE feed <> 'customers'
