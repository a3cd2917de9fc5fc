WITH routed AS (
    SELECT
        *,
        CASE
            WHEN generic_type IN ('CUS', 'CUS Submission', 'CUS CR') THEN 'cus'
            WHEN generic_type = 'Attestation' THEN 'attestation'
            WHEN generic_type = 'EST MIDC' THEN 'midc'
            WHEN generic_type = 'DSR' OR tool_id IS NOT NULL THEN 'model'
        END AS subject_kind
    FROM fact_task
)
SELECT
    task_id,
    generic_type,
    CASE
        WHEN generic_type = 'CUS RAI' THEN act.tool_name
        WHEN generic_type = 'OI' THEN pick.model_name
        WHEN subject_kind IS NULL THEN 'N/A'
        ELSE item_name
    END AS tool_name
FROM routed
LEFT JOIN inventory ON kind = subject_kind AND item_id = tool_id
LEFT JOIN $action_task_tools act USING (task_id)
LEFT JOIN $submission_first_models pick ON submission_id = tool_id
