-- Per batch with messages: distinct messages, events, quarantined and late events.
WITH {batched_events},
msg_counts AS (SELECT batch_id, COUNT(*) AS messages FROM batched GROUP BY batch_id),
ev_counts AS (SELECT batch_id, COUNT(*) AS events, COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed
              FROM events GROUP BY batch_id)
SELECT m.batch_id, m.messages, COALESCE(e.events, 0) AS events,
       m.messages - COALESCE(e.events, 0) AS quarantined, COALESCE(e.delayed, 0) AS delayed
FROM msg_counts m LEFT JOIN ev_counts e USING (batch_id)
