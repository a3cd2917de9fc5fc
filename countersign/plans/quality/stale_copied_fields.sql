WITH copies (field_name, row_id, stored_value, current_value) AS (
    SELECT 'dsr_status', dsr_id, dsr_status, code_name
    FROM fact_dsr JOIN ref_codes ON kind = 'dsr_status' AND code_id = dsr_status_id
    UNION ALL
    SELECT 'ait', id, p.ait, i.ait
    FROM rel_dsr_platform p JOIN inventory i ON kind = 'implementation' AND item_id = fact_sys_id
    UNION ALL
    SELECT
        'entity_in_progress',
        id,
        entity_in_progress,
        if(
            submission_status IN ('Initial Assessment', 'Model Development', 'Model Validation'),
            'Y', 'N'
        )
    FROM rel_dsr_association JOIN inventory ON kind = 'submission' AND item_id = entity_id
    WHERE entity_type = 'Submission'
)
FROM copies
WHERE stored_value <> current_value
