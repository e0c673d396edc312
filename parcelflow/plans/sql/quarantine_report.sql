-- Unusable distinct messages per reason.
WITH {topic_events},
classified AS (
    SELECT t.*, CASE
        WHEN t.raw_value IS NULL THEN 'null_value'
        WHEN e."offset" IS NOT NULL THEN NULL
        WHEN NOT json_valid(t.clean) THEN 'not_json'
        WHEN json_type(CAST(t.clean AS JSON)) <> 'OBJECT' THEN 'not_object'
        ELSE 'no_fields' END AS reason
    FROM texts t LEFT JOIN events e USING (topic, "partition", "offset")
)
SELECT reason, COUNT(*) AS messages FROM classified WHERE reason IS NOT NULL GROUP BY reason
