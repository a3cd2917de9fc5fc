-- The whole review table after the delivered changes.
SELECT
    m.* EXCLUDE (action),
    r.* EXCLUDE (
        dsr_id, model_id, dsr_title, rationale, target_deployment_date, updated_date_time,
        is_active, dsr_status_id
    )
FROM $merge_review_changes m
LEFT JOIN fact_dsr r ON r.dsr_id = m.dsr_id
