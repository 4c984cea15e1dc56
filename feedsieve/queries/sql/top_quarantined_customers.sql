SELECT ingest_date, feed,
       (row_number() OVER (PARTITION BY ingest_date, feed ORDER BY quarantined DESC, customer_id))::INTEGER
           AS place,
       customer_id, total, quarantined, top_reason
FROM (SELECT ingest_date, feed, customer_id, count(*) AS total, count(reject_reason) AS quarantined,
             first(reject_reason ORDER BY alike DESC, reject_reason) AS top_reason
      FROM (SELECT *, count(reject_reason)
                          OVER (PARTITION BY ingest_date, feed, customer_id, reject_reason) AS alike
            FROM judged_rows WHERE feed <> 'customers' AND customer_id IS NOT NULL)
      GROUP BY ingest_date, feed, customer_id)
WHERE quarantined > 0 QUALIFY place <= 10
