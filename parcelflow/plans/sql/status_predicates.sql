-- On-time and late flags of every event.
WITH {topic_events}
SELECT "partition", "offset", COALESCE(delivery_status = 'Shipping on time', FALSE) AS is_on_time,
       COALESCE(late_delivery_risk = 1, FALSE) AS is_late
FROM events
