SELECT r.*, h.fields AS header, coalesce(len(r.fields) > len(h.fields), true) AS malformed
FROM parsed_lines r JOIN parsed_lines h USING (ingest_date, feed, file_id)
WHERE r.record_no > 0 AND h.record_no = 0
