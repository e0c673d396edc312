-- Carrier report across batches: sums and plain means of batch means.
WITH {batched_events},
per_batch AS (
    SELECT batch_id, shipping_mode AS carrier_name, COUNT(*) AS total_shipments,
           AVG(days_for_shipping_real) AS avg_delivery_days,
           100.0 * COUNT(*) FILTER (WHERE late_delivery_risk = 1) / COUNT(*) AS on_time_rate,
           COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed_shipments
    FROM events WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100
    GROUP BY batch_id, shipping_mode
)
SELECT carrier_name, CAST(SUM(total_shipments) AS BIGINT) AS total_shipments,
       AVG(avg_delivery_days) AS avg_delivery_days, AVG(on_time_rate) AS on_time_rate,
       CAST(SUM(delayed_shipments) AS BIGINT) AS delayed_shipments
FROM per_batch GROUP BY carrier_name
ORDER BY total_shipments DESC, carrier_name
