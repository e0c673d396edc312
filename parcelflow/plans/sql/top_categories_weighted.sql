-- Top 20 categories by sales with event-level mean quantity and price.
WITH {batched_events},
per_batch AS (
    SELECT batch_id, category_name, COUNT(*) AS n,
           ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS sales,
           SUM(order_item_quantity) AS q, COUNT(order_item_quantity) AS qn,
           SUM(CAST(product_price AS DECIMAL(28, 8))) AS p, COUNT(product_price) AS pn
    FROM events WHERE category_name IS NOT NULL AND length(category_name) <= 150
    GROUP BY batch_id, category_name
)
SELECT category_name, CAST(SUM(n) AS BIGINT) AS total_shipments,
       CAST(SUM(sales) AS DECIMAL(18, 2)) AS total_sales,
       CAST(SUM(q) AS DOUBLE) / NULLIF(SUM(qn), 0) AS avg_quantity,
       CAST(SUM(p) AS DOUBLE) / NULLIF(SUM(pn), 0) AS avg_price
FROM per_batch GROUP BY category_name
ORDER BY total_sales DESC NULLS LAST, category_name
LIMIT 20
