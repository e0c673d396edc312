-- Per batch and carrier: shipments, mean real days, late share, late count.
WITH {batched_events}
SELECT batch_id, shipping_mode AS carrier_name, COUNT(*) AS total_shipments,
       AVG(days_for_shipping_real) AS avg_delivery_days,
       100.0 * COUNT(*) FILTER (WHERE late_delivery_risk = 1) / COUNT(*) AS on_time_rate,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed_shipments,
       batch_ts AS updated_at
FROM events
WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100
GROUP BY batch_id, batch_ts, shipping_mode
