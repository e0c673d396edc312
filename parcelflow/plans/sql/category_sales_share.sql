-- Sales share of each of the first six top categories among those six.
WITH {batched_events},
per_batch AS (
    SELECT batch_id, category_name,
           CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales
    FROM events WHERE category_name IS NOT NULL AND length(category_name) <= 150
    GROUP BY batch_id, category_name
),
top6 AS (
    SELECT category_name, CAST(SUM(total_sales) AS DECIMAL(18, 2)) AS total_sales
    FROM per_batch GROUP BY category_name
    ORDER BY total_sales DESC NULLS LAST, category_name LIMIT 6
)
SELECT category_name, total_sales,
       CASE WHEN SUM(total_sales) OVER () <> 0
            THEN CAST(total_sales AS DOUBLE) * 100 / CAST(SUM(total_sales) OVER () AS DOUBLE) END AS share_pct
FROM top6
