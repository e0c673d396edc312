-- Per batch and route: order city as origin, customer city as destination.
WITH {batched_events}
SELECT batch_id, order_city AS origin_city, customer_city AS destination_city, COUNT(*) AS shipment_count,
       AVG(days_for_shipping_real) AS avg_delivery_days,
       CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales,
       batch_ts AS updated_at
FROM events
WHERE order_city IS NOT NULL AND length(order_city) <= 100
  AND customer_city IS NOT NULL AND length(customer_city) <= 100
GROUP BY batch_id, batch_ts, order_city, customer_city
