SELECT feed, arrival_no, found AS customer_id, coalesce(found <> cell, false) AS repaired
FROM (SELECT feed, arrival_no, customer_id AS cell,
             nullif(regexp_extract(lower(customer_id), 'c[0-9]{5}'), '') AS found
      FROM feed_cells)
