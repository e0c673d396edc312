-- Events per shipping mode and delivery status, with the share of the mode.
WITH {batched_events},
pairs AS (SELECT shipping_mode, delivery_status, COUNT(*) AS events FROM events GROUP BY ALL)
SELECT shipping_mode, delivery_status, events,
       100.0 * events / SUM(events) OVER (PARTITION BY shipping_mode) AS pct_of_mode
FROM pairs
