SELECT ingest_date, feed, quarantine / greatest(total, 1) AS quarantine_rate FROM volume_counts
