-- Per partition: how far producer clocks trail broker append times.
WITH {topic_events},
timed AS (
    SELECT "partition",
           CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                THEN try_strptime("timestamp", ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS et,
           CAST(kafka_timestamp AT TIME ZONE 'UTC' AS TIMESTAMP) AS bt
    FROM events
),
lags AS (SELECT "partition", et, (epoch_us(bt) - epoch_us(et)) / 1e6 AS lag FROM timed)
SELECT "partition", COUNT(*) AS events, COUNT(et) AS timed_events,
       COUNT(*) FILTER (WHERE lag > 3600) AS late_events, COUNT(*) FILTER (WHERE lag < 0) AS ahead_events,
       MAX(lag) AS max_lag_seconds
FROM lags GROUP BY "partition"
