SELECT ingest_date, feed, file_id,
       CASE WHEN len(lacking) > 0
            THEN 'missing_required_columns:' || array_to_string(lacking, ',') END AS reject_reason,
       if(len(lacking) = 0, records - malformed_records, 0) AS passed,
       if(len(lacking) > 0, records - malformed_records, 0) AS quarantined
FROM (SELECT *, [replace(name, '_time', '_time_utc') FOR name IN expected
                 IF name NOT IN ('session_id', 'duration_ms', 'ingest_date')
                    AND NOT list_contains(header, name)] AS lacking
      FROM landed_files WHERE feed <> 'customers')
