SELECT * REPLACE (
    dsr_id::DECIMAL(24, 0) AS dsr_id,
    model_id::DECIMAL(24, 0) AS model_id,
    dsr_reviewer_id::DECIMAL(24, 0) AS dsr_reviewer_id,
    source_id::DECIMAL(24, 0) AS source_id,
    audit_created_by::DECIMAL(24, 0) AS audit_created_by,
    updated_by::DECIMAL(24, 0) AS updated_by,
    dsr_submitter_id::DECIMAL(24, 0) AS dsr_submitter_id,
    dsr_status_id::DECIMAL(24, 0) AS dsr_status_id,
    dsr_acknowledge_by::DECIMAL(24, 0) AS dsr_acknowledge_by
)
FROM fact_dsr
