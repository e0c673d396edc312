-- Order items rolled up to orders.
WITH {batched_events}
SELECT order_id, COUNT(*) AS item_events, SUM(sales) AS total_sales,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS late_items, MIN(batch_id) AS first_batch_id
FROM events WHERE order_id IS NOT NULL GROUP BY order_id
