-- Delivered and delayed shares of the latest batch, to one decimal.
WITH {batched_events},
stats AS (
    SELECT batch_id, batch_ts AS ts, COUNT(*) AS total,
           COUNT(*) FILTER (WHERE delivery_status = 'Shipping on time') AS delivered,
           COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed
    FROM events GROUP BY batch_id, batch_ts
),
latest AS (SELECT * FROM stats ORDER BY ts DESC, batch_id DESC LIMIT 1),
one AS (SELECT 1 AS k)
SELECT CAST(COALESCE(total, 0) AS BIGINT) AS total_shipments,
       COALESCE(CAST(ROUND(CAST(100.0 * delivered / total AS DECIMAL(38, 12)), 1) AS DOUBLE), 0.0) AS delivered_pct,
       COALESCE(CAST(ROUND(CAST(100.0 * delayed / total AS DECIMAL(38, 12)), 1) AS DOUBLE), 0.0) AS delayed_pct
FROM one LEFT JOIN latest ON TRUE
