-- The ten most recently detected late items.
WITH {batched_events}
SELECT "partition", "offset", shipment_id, customer_fname AS customer_name, customer_city,
       days_for_shipping_real AS delay_days
FROM events
WHERE late_delivery_risk = 1 AND shipment_id IS NOT NULL AND length(shipment_id) <= 100
  AND COALESCE(length(customer_city), 0) <= 100 AND COALESCE(length(shipping_mode), 0) <= 50
  AND COALESCE(length(delivery_status), 0) <= 50
ORDER BY batch_ts DESC, "offset" DESC, "partition" DESC
LIMIT 10
