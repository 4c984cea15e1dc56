SELECT ingest_date, coalesce(COLUMNS(* EXCLUDE (ingest_date)), 0)
FROM (SELECT ingest_date,
             c.total AS customers_total, c.clean AS customers_clean, c.quarantine AS customers_quarantine,
             e.total AS events_total, e.clean AS events_clean, e.quarantine AS events_quarantine,
             o.total AS orders_total, o.clean AS orders_clean, o.quarantine AS orders_quarantine,
             e.active_customers AS active_customers_events, o.active_customers AS active_customers_orders,
             c.quarantine_rate AS quarantine_rate_customers, e.quarantine_rate AS quarantine_rate_events,
             o.quarantine_rate AS quarantine_rate_orders,
             e.invalid_time_rate AS invalid_event_timestamp_rate,
             o.invalid_time_rate AS invalid_order_timestamp_rate,
             0::DOUBLE AS orphan_customer_rate_events, 0::DOUBLE AS orphan_customer_rate_orders,
             0::DOUBLE AS duplicate_id_rate_events, 0::DOUBLE AS duplicate_id_rate_orders,
             0::DOUBLE AS duplicate_fullrow_rate_events, 0::DOUBLE AS duplicate_fullrow_rate_orders,
             0::DOUBLE AS null_rate_customers_email, 0::DOUBLE AS null_rate_customers_country,
             0::DOUBLE AS null_rate_orders_amount, 0::DOUBLE AS null_rate_orders_currency,
             durations[1] AS duration_ms_p50, durations[2] AS duration_ms_p95,
             amounts[1] AS amount_p50, amounts[2] AS amount_p95
      FROM calendar
      LEFT JOIN (FROM rebuild_metrics_from_outputs WHERE feed = 'customers') c USING (ingest_date)
      LEFT JOIN (FROM rebuild_metrics_from_outputs WHERE feed = 'events') e USING (ingest_date)
      LEFT JOIN (FROM rebuild_metrics_from_outputs WHERE feed = 'orders') o USING (ingest_date)
      LEFT JOIN (SELECT ingest_date, quantile_cont(duration_ms, [0.5, 0.95]) AS durations
                 FROM good_events GROUP BY ALL) USING (ingest_date)
      LEFT JOIN (SELECT ingest_date, quantile_cont(amount, [0.5, 0.95]) AS amounts
                 FROM good_orders GROUP BY ALL) USING (ingest_date))
