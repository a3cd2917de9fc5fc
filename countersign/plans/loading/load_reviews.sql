WITH decided AS (
    SELECT
        *,
        CASE
            WHEN dsr_id IN (SELECT dsr_id FROM fact_dsr) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY dsr_id ORDER BY record_id) > 1 THEN 'repeated'
            ELSE 'loaded'
        END AS outcome
    FROM $valid_records
)
SELECT record_id, coalesce(d.outcome, 'invalid') AS outcome, loaded.* EXCLUDE (record_id, outcome)
FROM (SELECT DISTINCT record_id FROM dsr_inbox)
LEFT JOIN decided d USING (record_id)
LEFT JOIN (FROM decided WHERE outcome = 'loaded') loaded USING (record_id)
