-- One totals row per batch with events.
WITH {batched_events}
SELECT batch_id, batch_ts AS "timestamp", COUNT(*) AS total_shipments,
       COUNT(*) FILTER (WHERE delivery_status = 'Shipping on time') AS delivered,
       COUNT(*) - COUNT(*) FILTER (WHERE delivery_status = 'Shipping on time') AS in_transit,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed,
       COALESCE(AVG(days_for_shipping_real), 0.0) AS avg_delivery_days,
       100.0 * COUNT(*) FILTER (WHERE delivery_status = 'Shipping on time') / COUNT(*) AS on_time_delivery_rate
FROM events GROUP BY batch_id, batch_ts
