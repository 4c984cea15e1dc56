SELECT h.ingest_date, h.events_clean, count(earlier.events_clean) AS trailing_days_used,
       median(earlier.events_clean::DOUBLE) AS trailing_median
FROM volume_history h
LEFT JOIN LATERAL (SELECT events_clean FROM volume_history p WHERE p.ingest_date < h.ingest_date
                   ORDER BY p.ingest_date DESC LIMIT 7) earlier ON true
GROUP BY h.ingest_date, h.events_clean
