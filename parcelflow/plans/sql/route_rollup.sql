-- Route list across batches, busiest first.
WITH {batched_events},
per_batch AS (
    SELECT batch_id, order_city AS origin_city, customer_city AS destination_city, COUNT(*) AS shipment_count,
           AVG(days_for_shipping_real) AS avg_delivery_days,
           CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales
    FROM events
    WHERE order_city IS NOT NULL AND length(order_city) <= 100
      AND customer_city IS NOT NULL AND length(customer_city) <= 100
    GROUP BY batch_id, order_city, customer_city
)
SELECT origin_city, destination_city, CAST(SUM(shipment_count) AS BIGINT) AS shipment_count,
       CAST(SUM(total_sales) AS DECIMAL(18, 2)) AS total_sales, AVG(avg_delivery_days) AS avg_delivery_days
FROM per_batch GROUP BY origin_city, destination_city
ORDER BY shipment_count DESC, origin_city, destination_city
