-- Rows each summary table holds per batch after a backfill.
WITH {batched_events},
t AS (
    SELECT 'shipment_stats' AS table_name, batch_id, 1 AS n FROM events GROUP BY batch_id
    UNION ALL SELECT 'carrier_performance', batch_id, COUNT(DISTINCT shipping_mode) FROM events
        WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100 GROUP BY batch_id
    UNION ALL SELECT 'shipping_mode_stats', batch_id, COUNT(DISTINCT shipping_mode) FROM events
        WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 50 GROUP BY batch_id
    UNION ALL SELECT 'category_analytics', batch_id, COUNT(DISTINCT category_name) FROM events
        WHERE category_name IS NOT NULL AND length(category_name) <= 150 GROUP BY batch_id
    UNION ALL SELECT 'city_stats', batch_id, COUNT(*) FROM (
        SELECT DISTINCT batch_id, customer_city, customer_state, customer_country FROM events
        WHERE customer_city IS NOT NULL AND length(customer_city) <= 100
          AND COALESCE(length(customer_state), 0) <= 100 AND COALESCE(length(customer_country), 0) <= 100)
        GROUP BY batch_id
    UNION ALL SELECT 'route_analytics', batch_id, COUNT(*) FROM (
        SELECT DISTINCT batch_id, order_city, customer_city FROM events
        WHERE order_city IS NOT NULL AND length(order_city) <= 100
          AND customer_city IS NOT NULL AND length(customer_city) <= 100) GROUP BY batch_id
    UNION ALL SELECT 'hourly_shipments', batch_id, 1 FROM events GROUP BY batch_id
    UNION ALL SELECT 'carrier_aggregations', batch_id, COUNT(*) FROM (
        SELECT DISTINCT batch_id, shipping_mode FROM events) GROUP BY batch_id
    UNION ALL SELECT 'category_aggregations', batch_id, COUNT(*) FROM (
        SELECT DISTINCT batch_id, category_name FROM events) GROUP BY batch_id
    UNION ALL SELECT 'delayed_shipments', batch_id, COUNT(*) FROM events
        WHERE late_delivery_risk = 1 AND shipment_id IS NOT NULL AND length(shipment_id) <= 100
          AND COALESCE(length(customer_city), 0) <= 100 AND COALESCE(length(shipping_mode), 0) <= 50
          AND COALESCE(length(delivery_status), 0) <= 50 GROUP BY batch_id
)
SELECT table_name, batch_id, CAST(n AS BIGINT) AS rows_written FROM t WHERE n > 0
