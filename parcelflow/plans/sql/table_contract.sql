-- Events each relational table refuses, with the reason.
WITH {batched_events},
checks AS (
    SELECT 'carrier_performance' AS table_name, "partition", "offset",
           CASE WHEN shipping_mode IS NULL THEN 'null_key' WHEN length(shipping_mode) > 100 THEN 'too_long' END AS reason
    FROM events
    UNION ALL SELECT 'shipping_mode_stats', "partition", "offset",
           CASE WHEN shipping_mode IS NULL THEN 'null_key' WHEN length(shipping_mode) > 50 THEN 'too_long' END
    FROM events
    UNION ALL SELECT 'category_analytics', "partition", "offset",
           CASE WHEN category_name IS NULL THEN 'null_key' WHEN length(category_name) > 150 THEN 'too_long' END
    FROM events
    UNION ALL SELECT 'city_stats', "partition", "offset",
           CASE WHEN customer_city IS NULL THEN 'null_key'
                WHEN length(customer_city) > 100 OR length(customer_state) > 100 OR length(customer_country) > 100
                THEN 'too_long' END
    FROM events
    UNION ALL SELECT 'route_analytics', "partition", "offset",
           CASE WHEN order_city IS NULL OR customer_city IS NULL THEN 'null_key'
                WHEN length(order_city) > 100 OR length(customer_city) > 100 THEN 'too_long' END
    FROM events
    UNION ALL SELECT 'delayed_shipments', "partition", "offset",
           CASE WHEN shipment_id IS NULL THEN 'null_key'
                WHEN length(shipment_id) > 100 OR length(customer_city) > 100 OR length(shipping_mode) > 50
                     OR length(delivery_status) > 50 THEN 'too_long' END
    FROM events WHERE late_delivery_risk = 1
)
SELECT table_name, "partition", "offset", reason FROM checks WHERE reason IS NOT NULL
