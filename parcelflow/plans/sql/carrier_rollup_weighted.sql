-- Carrier report with event-level means over all batches.
WITH {batched_events}
SELECT shipping_mode AS carrier_name, COUNT(*) AS total_shipments,
       AVG(days_for_shipping_real) AS avg_delivery_days,
       100.0 * COUNT(*) FILTER (WHERE late_delivery_risk = 1) / COUNT(*) AS on_time_rate,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed_shipments
FROM events WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100
GROUP BY shipping_mode
ORDER BY total_shipments DESC, carrier_name
