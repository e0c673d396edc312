-- Top 20 categories by summed stored sales; plain means of batch means.
WITH {batched_events},
per_batch AS (
    SELECT batch_id, category_name, COUNT(*) AS total_shipments,
           CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales,
           AVG(order_item_quantity) AS avg_quantity,
           CAST(ROUND(SUM(CAST(product_price AS DECIMAL(28, 8))) / COUNT(product_price), 2) AS DECIMAL(18, 2)) AS avg_price
    FROM events WHERE category_name IS NOT NULL AND length(category_name) <= 150
    GROUP BY batch_id, category_name
)
SELECT category_name, CAST(SUM(total_shipments) AS BIGINT) AS total_shipments,
       CAST(SUM(total_sales) AS DECIMAL(18, 2)) AS total_sales,
       AVG(avg_quantity) AS avg_quantity, AVG(CAST(avg_price AS DOUBLE)) AS avg_price
FROM per_batch GROUP BY category_name
ORDER BY total_sales DESC NULLS LAST, category_name
LIMIT 20
