-- Late items per mode: mean real days and mean days beyond schedule.
WITH {batched_events}
SELECT shipping_mode, COUNT(*) AS late_items, AVG(days_for_shipping_real) AS avg_delay_days,
       AVG(days_for_shipping_real - days_for_shipment_scheduled) AS avg_days_over_schedule
FROM events WHERE late_delivery_risk = 1 AND shipping_mode IS NOT NULL
GROUP BY shipping_mode
