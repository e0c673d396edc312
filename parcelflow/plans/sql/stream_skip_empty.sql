-- Batches whose offset ranges hold at least one message.
SELECT DISTINCT b.batch_id
FROM shipment_messages m
JOIN stream_batches b ON m.topic = b.topic AND m."partition" = b."partition"
 AND m."offset" >= b.start_offset AND m."offset" < b.end_offset
