-- Usable shipment events of logged batches, in DuckDB SQL.
-- Distinct messages are matched to the offset range of their batch, the
-- JSON value is parsed (bare NaN/Infinity first turned into null), each of
-- the 27 fields is kept only when its JSON type fits, and messages without
-- any surviving field are dropped.
messages AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM shipment_messages
),
batched AS (
    SELECT m.*, b.batch_id, CAST(b.planned_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS batch_ts
    FROM messages m
    JOIN stream_batches b
      ON m.topic = b.topic AND m."partition" = b."partition"
     AND m."offset" >= b.start_offset AND m."offset" < b.end_offset
),
texts AS (
    SELECT *, decode(value) AS raw_value,
           regexp_replace(decode(value), '([:\[,]\s*)-?(NaN|Infinity)', '\1null', 'g') AS clean
    FROM batched
),
objects AS (
    SELECT *, CAST(clean AS JSON) AS j FROM texts
    WHERE clean IS NOT NULL AND json_valid(clean) AND json_type(CAST(clean AS JSON)) = 'OBJECT'
),
typed AS (
    SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, raw_value, batch_id, batch_ts,
{fields}
    FROM objects
),
events AS (
    SELECT * FROM typed WHERE {any_field}
)
