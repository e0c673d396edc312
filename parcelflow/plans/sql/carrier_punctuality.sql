-- Per carrier: late, not-late and on-time shares over all logged batches.
WITH {batched_events}
SELECT shipping_mode AS carrier_name, COUNT(*) AS shipments,
       100.0 * COUNT(*) FILTER (WHERE late_delivery_risk = 1) / COUNT(*) AS late_rate,
       100.0 * (COUNT(*) - COUNT(*) FILTER (WHERE late_delivery_risk = 1)) / COUNT(*) AS not_late_rate,
       100.0 * COUNT(*) FILTER (WHERE delivery_status = 'Shipping on time') / COUNT(*) AS on_time_share
FROM events WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100
GROUP BY shipping_mode
