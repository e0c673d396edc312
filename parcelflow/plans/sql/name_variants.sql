-- Spellings that differ only in case and white space, each with the most frequent one.
WITH {topic_events},
named AS (
    UNPIVOT (SELECT shipping_mode, category_name, customer_city, customer_state, customer_country, order_city, delivery_status FROM events)
    ON COLUMNS(*) INTO NAME field VALUE value
),
counted AS (
    SELECT field, value, COUNT(*) AS events, lower(trim(regexp_replace(value, '[\s\pZ]+', ' ', 'g'))) AS plain FROM named GROUP BY ALL
)
SELECT field, value, events, first_value(value) OVER (PARTITION BY field, plain ORDER BY events DESC, value) AS canonical_value
FROM counted
