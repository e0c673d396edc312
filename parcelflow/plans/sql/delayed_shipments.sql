-- Alert rows for late items that pass the alert table's column rules.
WITH {batched_events}
SELECT shipment_id, order_id, customer_fname AS customer_name, customer_city, shipping_mode AS carrier,
       shipping_mode, delivery_status AS status, days_for_shipping_real AS delay_days,
       days_for_shipping_real - days_for_shipment_scheduled AS days_over_schedule,
       late_delivery_risk, batch_ts AS detected_at, batch_id, "partition", "offset"
FROM events
WHERE late_delivery_risk = 1 AND shipment_id IS NOT NULL AND length(shipment_id) <= 100
  AND COALESCE(length(customer_city), 0) <= 100 AND COALESCE(length(shipping_mode), 0) <= 50
  AND COALESCE(length(delivery_status), 0) <= 50
