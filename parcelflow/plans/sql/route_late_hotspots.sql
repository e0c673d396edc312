-- Routes with late items and at least 5 events, most late items first.
WITH {batched_events}
SELECT order_city AS origin_city, customer_city AS destination_city, COUNT(*) AS shipment_count,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS late_items,
       100.0 * COUNT(*) FILTER (WHERE late_delivery_risk = 1) / COUNT(*) AS late_rate
FROM events
WHERE order_city IS NOT NULL AND length(order_city) <= 100 AND customer_city IS NOT NULL AND length(customer_city) <= 100
GROUP BY ALL HAVING shipment_count >= 5 AND late_items > 0
ORDER BY late_items DESC, origin_city, destination_city
