SELECT * REPLACE (
    id::DECIMAL(24, 0) AS id,
    dsr_id::DECIMAL(24, 0) AS dsr_id,
    platform_id::DECIMAL(24, 0) AS platform_id,
    model_id::DECIMAL(24, 0) AS model_id,
    fact_sys_id::DECIMAL(24, 0) AS fact_sys_id,
    audit_created_by::DECIMAL(24, 0) AS audit_created_by,
    updated_by::DECIMAL(24, 0) AS updated_by
)
FROM rel_dsr_platform
