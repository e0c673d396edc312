-- The totals row of the newest batch, or a row of zeros.
WITH {batched_events},
stats AS (
    SELECT batch_id, batch_ts AS ts, COUNT(*) AS total_shipments,
           COUNT(*) FILTER (WHERE delivery_status = 'Shipping on time') AS delivered,
           COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed,
           COALESCE(AVG(days_for_shipping_real), 0.0) AS avg_delivery_days
    FROM events GROUP BY batch_id, batch_ts
),
latest AS (SELECT * FROM stats ORDER BY ts DESC, batch_id DESC LIMIT 1),
one AS (SELECT 1 AS k)
SELECT CAST(COALESCE(total_shipments, 0) AS BIGINT) AS total_shipments,
       CAST(COALESCE(delivered, 0) AS BIGINT) AS delivered,
       CAST(COALESCE(total_shipments - delivered, 0) AS BIGINT) AS in_transit,
       CAST(COALESCE(delayed, 0) AS BIGINT) AS delayed,
       COALESCE(avg_delivery_days, 0.0) AS avg_delivery_days,
       COALESCE(100.0 * delivered / total_shipments, 0.0) AS on_time_delivery_rate,
       ts AS "timestamp"
FROM one LEFT JOIN latest ON TRUE
