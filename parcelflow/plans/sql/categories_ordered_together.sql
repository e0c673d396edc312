-- Pairs of product categories that share an order, with their lift over chance.
WITH held AS (
    SELECT DISTINCT order_id, category_name FROM order_item_export WHERE category_name IS NOT NULL
),
each AS (
    SELECT category_name, COUNT(*) AS orders FROM held GROUP BY ALL
)
SELECT a.category_name AS category_a, b.category_name AS category_b, COUNT(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.category_name < b.category_name
JOIN each x ON x.category_name = a.category_name JOIN each y ON y.category_name = b.category_name
GROUP BY ALL
