-- Payloads sent more than once: first copy and number of copies.
WITH {topic_events},
ranked AS (
    SELECT "partition", "offset", shipment_id, raw_value,
           COUNT(*) OVER (PARTITION BY raw_value) AS copies,
           ROW_NUMBER() OVER (PARTITION BY raw_value ORDER BY kafka_timestamp, "partition", "offset") AS rn
    FROM events
)
SELECT "partition", "offset", shipment_id, copies FROM ranked WHERE rn = 1 AND copies >= 2
