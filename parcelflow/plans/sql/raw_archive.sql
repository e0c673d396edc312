-- Every consumed message of a logged batch, decodable or not.
WITH {batched_events}
SELECT raw_value, topic, "partition", "offset", CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP) AS kafka_timestamp,
       batch_ts AS processed_at, batch_id
FROM texts
