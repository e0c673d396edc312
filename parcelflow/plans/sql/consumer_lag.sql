-- Per partition: committed and logged ends, newest offset, messages not yet committed.
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset" FROM shipment_messages),
log AS (
    SELECT "partition", MAX(end_offset) FILTER (WHERE committed_at IS NOT NULL) AS committed_end_offset,
           MAX(end_offset) AS logged_end_offset
    FROM stream_batches GROUP BY "partition"
),
per_part AS (
    SELECT m."partition", MAX(m."offset") + 1 AS latest_offset,
           COUNT(*) FILTER (WHERE l.committed_end_offset IS NULL OR m."offset" >= l.committed_end_offset) AS pending
    FROM msgs m LEFT JOIN log l ON m."partition" = l."partition" GROUP BY m."partition"
)
SELECT COALESCE(l."partition", p."partition") AS "partition", l.committed_end_offset, l.logged_end_offset,
       p.latest_offset, CAST(COALESCE(p.pending, 0) AS BIGINT) AS pending_messages
FROM log l FULL OUTER JOIN per_part p ON l."partition" = p."partition"
