-- Shipments per event-time hour across batches, sales rounded per batch and hour.
WITH {batched_events},
timed AS (
    SELECT *, date_trunc('hour', try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])) AS hour_timestamp
    FROM events
    WHERE regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
),
per_batch AS (
    SELECT batch_id, hour_timestamp, COUNT(*) AS shipment_count,
           CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales
    FROM timed WHERE hour_timestamp IS NOT NULL GROUP BY batch_id, hour_timestamp
)
SELECT hour_timestamp, CAST(SUM(shipment_count) AS BIGINT) AS shipment_count,
       CAST(SUM(total_sales) AS DECIMAL(18, 2)) AS total_sales
FROM per_batch GROUP BY hour_timestamp ORDER BY hour_timestamp
