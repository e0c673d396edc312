-- Per category: events, late items and the late share over all logged batches.
WITH {batched_events}
SELECT category_name, COUNT(*) AS events, COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS late_items,
       100.0 * COUNT(*) FILTER (WHERE late_delivery_risk = 1) / COUNT(*) AS late_rate
FROM events WHERE category_name IS NOT NULL
GROUP BY category_name
