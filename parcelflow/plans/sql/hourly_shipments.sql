-- Per batch, filed under the processing hour of the batch clock.
WITH {batched_events}
SELECT batch_id, date_trunc('hour', batch_ts) AS hour_timestamp, COUNT(*) AS shipment_count,
       CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales,
       batch_ts AS created_at
FROM events GROUP BY batch_id, batch_ts
