SELECT ingest_date, COLUMNS('_(total|clean|quarantine)$'), active_customers_events, quarantine_rate_events
FROM daily_metrics
UNION ALL BY NAME SELECT * FROM daily_history WHERE ingest_date NOT IN (FROM calendar)
