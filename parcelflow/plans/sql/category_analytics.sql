-- Per batch and category: shipments, sales and mean price in cents, mean quantity.
WITH {batched_events}
SELECT batch_id, category_name, COUNT(*) AS total_shipments,
       CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales,
       AVG(order_item_quantity) AS avg_quantity,
       CAST(ROUND(SUM(CAST(product_price AS DECIMAL(28, 8))) / COUNT(product_price), 2) AS DECIMAL(18, 2)) AS avg_price,
       batch_ts AS updated_at
FROM events
WHERE category_name IS NOT NULL AND length(category_name) <= 150
GROUP BY batch_id, batch_ts, category_name
