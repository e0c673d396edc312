-- Input, accepted and rejected order-item rows.
WITH rows AS (
    SELECT *,
      (TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(order_item_quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(order_item_quantity) END AS DOUBLE)) AS INTEGER) IS NULL
       OR TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(days_for_shipping_real, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(days_for_shipping_real) END AS DOUBLE)) AS INTEGER) IS NULL
       OR TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(days_for_shipment_scheduled, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(days_for_shipment_scheduled) END AS DOUBLE)) AS INTEGER) IS NULL
       OR TRY_CAST(trunc(TRY_CAST(CASE WHEN regexp_full_match(late_delivery_risk, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN trim(late_delivery_risk) END AS DOUBLE)) AS INTEGER) IS NULL
       OR (product_price IS NOT NULL AND NOT regexp_full_match(product_price, '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])\s*'))
       OR (sales IS NOT NULL AND NOT regexp_full_match(sales, '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])\s*'))
       OR (order_item_discount IS NOT NULL AND NOT regexp_full_match(order_item_discount, '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])\s*'))
       OR (order_item_profit_ratio IS NOT NULL AND NOT regexp_full_match(order_item_profit_ratio, '\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])\s*'))
      ) AS rejected
    FROM order_item_export
)
SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE NOT rejected) AS accepted_rows,
       COUNT(*) FILTER (WHERE rejected) AS rejected_rows,
       COALESCE(100.0 * COUNT(*) FILTER (WHERE NOT rejected) / NULLIF(COUNT(*), 0), 0.0) AS accepted_pct
FROM rows
