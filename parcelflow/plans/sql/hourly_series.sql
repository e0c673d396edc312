-- Shipments and sales per processing hour across batches.
WITH {batched_events},
per_batch AS (
    SELECT batch_id, date_trunc('hour', batch_ts) AS hour_timestamp, COUNT(*) AS shipment_count,
           CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales
    FROM events GROUP BY batch_id, batch_ts
)
SELECT hour_timestamp, CAST(SUM(shipment_count) AS BIGINT) AS shipment_count,
       CAST(SUM(total_sales) AS DECIMAL(18, 2)) AS total_sales
FROM per_batch GROUP BY hour_timestamp ORDER BY hour_timestamp
