-- Per batch and customer city, state and country.
WITH {batched_events}
SELECT batch_id, customer_city AS city_name, customer_state AS state, customer_country AS country,
       COUNT(*) AS total_shipments,
       CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales,
       AVG(days_for_shipping_real) AS avg_delivery_days, batch_ts AS updated_at
FROM events
WHERE customer_city IS NOT NULL AND length(customer_city) <= 100
  AND COALESCE(length(customer_state), 0) <= 100 AND COALESCE(length(customer_country), 0) <= 100
GROUP BY batch_id, batch_ts, customer_city, customer_state, customer_country
