-- Per batch: events archived and late items alerted before column rules.
WITH {batched_events}
SELECT batch_id, COUNT(*) AS shipments_written,
       COUNT(*) FILTER (WHERE late_delivery_risk = 1) AS delayed_written
FROM events GROUP BY batch_id
