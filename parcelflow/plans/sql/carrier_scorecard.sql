-- Carrier report for display: means to one decimal and a status flag.
WITH {batched_events},
per_batch AS (
    SELECT batch_id, shipping_mode AS carrier_name, COUNT(*) AS total_shipments,
           AVG(days_for_shipping_real) AS avg_delivery_days,
           100.0 * COUNT(*) FILTER (WHERE late_delivery_risk = 1) / COUNT(*) AS on_time_rate,
           COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed_shipments
    FROM events WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100
    GROUP BY batch_id, shipping_mode
),
rollup AS (
    SELECT carrier_name, SUM(total_shipments) AS total_shipments, AVG(avg_delivery_days) AS d,
           AVG(on_time_rate) AS r, SUM(delayed_shipments) AS delayed_shipments
    FROM per_batch GROUP BY carrier_name
)
SELECT carrier_name, CAST(total_shipments AS BIGINT) AS total_shipments,
       CAST(ROUND(CAST(d AS DECIMAL(38, 12)), 1) AS DOUBLE) AS avg_delivery_days,
       CAST(ROUND(CAST(r AS DECIMAL(38, 12)), 1) AS DOUBLE) AS on_time_rate,
       CAST(delayed_shipments AS BIGINT) AS delayed_shipments,
       CASE WHEN r > 80 THEN 'good' ELSE 'warning' END AS status
FROM rollup ORDER BY total_shipments DESC, carrier_name
