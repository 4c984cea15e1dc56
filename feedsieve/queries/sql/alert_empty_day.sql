SELECT ingest_date, hours_present, missing_hours, coverage_severity
FROM detect_partial_load WHERE coverage_severity = 'high'
