-- Totals per carrier over every event of the topic, logged batches or not.
WITH {topic_events}
SELECT shipping_mode AS carrier_name, COUNT(*) AS total_shipments,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed_shipments,
       AVG(days_for_shipping_real) AS avg_delivery_days
FROM events WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100
GROUP BY shipping_mode
