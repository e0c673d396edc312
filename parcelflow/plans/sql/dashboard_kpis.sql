-- Dashboard headline: latest batch totals, shares and active carriers.
WITH {batched_events},
stats AS (
    SELECT batch_id, batch_ts AS ts, COUNT(*) AS total,
           COUNT(*) FILTER (WHERE delivery_status = 'Shipping on time') AS delivered,
           COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed
    FROM events GROUP BY batch_id, batch_ts
),
latest AS (SELECT * FROM stats ORDER BY ts DESC, batch_id DESC LIMIT 1),
modes AS (SELECT COUNT(DISTINCT shipping_mode) AS active_carriers FROM events
          WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100),
one AS (SELECT 1 AS k)
SELECT CAST(COALESCE(total, 0) AS BIGINT) AS total_shipments,
       CAST(COALESCE(delivered, 0) AS BIGINT) AS delivered,
       CAST(COALESCE(delayed, 0) AS BIGINT) AS delayed,
       COALESCE(CAST(ROUND(CAST(100.0 * delivered / total AS DECIMAL(38, 12)), 1) AS DOUBLE), 0.0) AS delivered_pct,
       COALESCE(CAST(ROUND(CAST(100.0 * delayed / total AS DECIMAL(38, 12)), 1) AS DOUBLE), 0.0) AS delayed_pct,
       CAST(modes.active_carriers AS BIGINT) AS active_carriers
FROM one LEFT JOIN latest ON TRUE CROSS JOIN modes
