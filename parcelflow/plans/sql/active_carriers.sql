-- Number of carriers in the carrier report.
WITH {batched_events}
SELECT CAST(COUNT(DISTINCT shipping_mode) AS BIGINT) AS active_carriers
FROM events WHERE shipping_mode IS NOT NULL AND length(shipping_mode) <= 100
