SELECT
    row_number() OVER (
        ORDER BY dsr_id, ims_model_number_parent NULLS FIRST, ims_model_number_child NULLS FIRST
    )::DECIMAL(24, 0) AS link_id,
    *,
    'Y' AS is_active,
    TIMESTAMP '2025-01-01' AS audit_created_date_time,
    (-4)::DECIMAL(24, 0) AS audit_created_by,
    TIMESTAMP '2025-01-01' AS updated_date_time,
    NULL::DECIMAL(24, 0) AS updated_by
FROM (
    SELECT DISTINCT dsr_id, ims_model_number_parent, ims_model_number_child
    FROM rel_dsr_ims_association
)
