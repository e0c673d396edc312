-- The ten most recently archived events.
WITH {batched_events}
SELECT "partition", "offset", shipment_id,
       CASE WHEN customer_fname IS NULL AND customer_lname IS NULL THEN NULL
            ELSE concat_ws(' ', customer_fname, customer_lname) END AS customer_name,
       customer_city, shipping_mode, delivery_status, late_delivery_risk
FROM events
ORDER BY batch_ts DESC, "offset" DESC, "partition" DESC
LIMIT 10
