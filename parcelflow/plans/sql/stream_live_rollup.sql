-- Running shipment and late totals after each batch, with that batch's on-time rate.
WITH {batched_events},
stats AS (
    SELECT batch_id, COUNT(*) AS total, COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed,
           100.0 * COUNT(*) FILTER (WHERE delivery_status = 'Shipping on time') / COUNT(*) AS rate
    FROM events GROUP BY batch_id
)
SELECT batch_id, CAST(SUM(total) OVER (ORDER BY batch_id) AS BIGINT) AS cumulative_shipments,
       CAST(SUM(delayed) OVER (ORDER BY batch_id) AS BIGINT) AS cumulative_delayed,
       rate AS latest_on_time_delivery_rate
FROM stats ORDER BY batch_id
