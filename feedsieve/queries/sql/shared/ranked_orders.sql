SELECT *, [order_time_utc IS NOT NULL, customer_id IS NOT NULL, amount IS NOT NULL,
           currency IS NOT NULL, status IS NOT NULL] AS completeness,
       row_number() OVER (
           PARTITION BY ingest_date, order_id
           ORDER BY completeness DESC, order_time_utc DESC NULLS LAST, arrival_no DESC) AS place
FROM (SELECT arrival_no, ingest_date, trim(order_id, (FROM white_space)) AS order_id,
             nullif(regexp_extract(lower(customer_id), 'c[0-9]{5}'), '') AS customer_id,
             t.time_utc AS order_time_utc, n.number AS amount, k.canonical AS currency,
             s.canonical AS status, order_time, claimed_date
      FROM order_cells c
      LEFT JOIN time_readings t ON t.cell = c.order_time
      LEFT JOIN number_readings n ON n.cell = c.amount
      LEFT JOIN category_readings k ON k.field = 'currency' AND k.cell = c.currency
      LEFT JOIN category_readings s ON s.field = 'order_status' AND s.cell = c.status)
