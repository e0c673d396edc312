-- Top 10 customer cities by shipments, ranked, with whole-unit sales.
WITH {batched_events},
per_batch AS (
    SELECT batch_id, customer_city AS city_name, customer_state AS state, customer_country AS country,
           COUNT(*) AS total_shipments,
           CAST(ROUND(SUM(CAST(sales AS DECIMAL(28, 8))), 2) AS DECIMAL(18, 2)) AS total_sales
    FROM events
    WHERE customer_city IS NOT NULL AND length(customer_city) <= 100
      AND COALESCE(length(customer_state), 0) <= 100 AND COALESCE(length(customer_country), 0) <= 100
    GROUP BY batch_id, customer_city, customer_state, customer_country
),
cities AS (
    SELECT city_name, state, country, SUM(total_shipments) AS total_shipments,
           CAST(SUM(total_sales) AS DECIMAL(18, 2)) AS total_sales
    FROM per_batch GROUP BY city_name, state, country
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_shipments DESC, city_name NULLS LAST, state NULLS LAST,
                                country NULLS LAST) AS INTEGER) AS rank,
       city_name, state, country, CAST(total_shipments AS BIGINT) AS total_shipments, total_sales,
       CAST(ROUND(total_sales, 0) AS BIGINT) AS sales_whole
FROM cities
ORDER BY rank LIMIT 10
