-- Per batch and hour of each event's own producer clock.
WITH {batched_events},
timed AS (
    SELECT *, date_trunc('hour', try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])) AS hour_timestamp
    FROM events
    WHERE regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
)
SELECT batch_id, hour_timestamp, COUNT(*) AS shipment_count,
       CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales,
       batch_ts AS created_at
FROM timed WHERE hour_timestamp IS NOT NULL
GROUP BY batch_id, batch_ts, hour_timestamp
