-- Per logged range: offsets it covers, messages found and missing, first missing offset.
WITH log AS (SELECT DISTINCT batch_id, topic, "partition", start_offset, end_offset FROM stream_batches),
covered AS (SELECT batch_id, topic, "partition", UNNEST(RANGE(start_offset, end_offset)) AS "offset" FROM log),
found AS (SELECT DISTINCT topic, "partition", "offset", TRUE AS present FROM shipment_messages),
checked AS (
    SELECT c.*, f.present FROM covered c
    LEFT JOIN found f ON c.topic = f.topic AND c."partition" = f."partition" AND c."offset" = f."offset"
)
SELECT l.batch_id, l.topic, l."partition", l.end_offset - l.start_offset AS expected_messages,
       COUNT(c.present) AS found_messages, COUNT(c."offset") - COUNT(c.present) AS lost_messages,
       MIN(c."offset") FILTER (WHERE c.present IS NULL) AS first_lost_offset
FROM log l
LEFT JOIN checked c ON l.batch_id = c.batch_id AND l.topic = c.topic AND l."partition" = c."partition"
GROUP BY l.batch_id, l.topic, l."partition", l.start_offset, l.end_offset
