-- Document collection per batch and shipping mode (null mode is a group).
WITH {batched_events}
SELECT batch_id, shipping_mode, COUNT(*) AS shipment_count, AVG(days_for_shipping_real) AS avg_delivery_days,
       SUM(sales) AS total_sales, batch_ts AS updated_at
FROM events GROUP BY batch_id, batch_ts, shipping_mode
