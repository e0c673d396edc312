-- Per batch and shipping mode, sales rounded to cents.
WITH {batched_events}
SELECT batch_id, shipping_mode, COUNT(*) AS total_shipments, AVG(days_for_shipping_real) AS avg_delivery_days,
       CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales,
       batch_ts AS updated_at
FROM events WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 50
GROUP BY batch_id, batch_ts, shipping_mode
