SELECT DISTINCT
    dsr_id,
    fact_sys_id,
    'Y' AS is_active,
    TIMESTAMP '2025-01-01' AS audit_created_date_time,
    (-4)::DECIMAL(24, 0) AS audit_created_by,
    TIMESTAMP '2025-01-01' AS updated_date_time,
    NULL::DECIMAL(24, 0) AS updated_by
FROM rel_dsr_platform
