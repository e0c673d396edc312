-- Document collection per batch and category (null category is a group).
WITH {batched_events}
SELECT batch_id, category_name, COUNT(*) AS shipment_count, SUM(sales) AS total_sales,
       AVG(order_item_quantity) AS avg_quantity, batch_ts AS updated_at
FROM events GROUP BY batch_id, batch_ts, category_name
