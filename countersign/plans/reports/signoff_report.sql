WITH covered AS (
    SELECT dsr_id, model_id FROM fact_dsr
    UNION
    SELECT dsr_id, ims_model_number_child FROM rel_dsr_ims_association
)
SELECT
    row_number() OVER (
        ORDER BY r.dsr_id, a.id, c.model_id NULLS FIRST, p.id NULLS FIRST, u.full_name NULLS FIRST
    ) AS view_id,
    r.dsr_id,
    a.entity_type,
    a.entity_id,
    c.model_id,
    m.item_name AS model_name,
    if(s.model_id = c.model_id AND s.item_id = a.entity_id, 'Y', 'N') AS is_source,
    a.association_date,
    if(
        s.submission_status IN ('Initial Assessment', 'Model Development', 'Model Validation'),
        'Y', 'N'
    ) AS entity_in_progress,
    r.dsr_title AS title,
    if(i.ait = 'N', i.item_name, y.code_name) AS production_platform,
    r.deployment_prior_to_approval,
    r.rationale,
    r.impl_testing_due_date AS implementation_testing_due_date,
    r.target_deployment_date,
    r.actual_deployment_date,
    r.release_identifier,
    u.full_name AS dsr_reviewer_name,
    if(t.code_name IN ('Deployed - Pending MRM Review', 'Complete'), 'Y', 'N')
        AS dsr_reviewer_approval,
    if(t.code_name = 'Complete', 'Y', 'N') AS mrm_acknowledgement,
    t.code_name AS dsr_status,
    r.audit_created_date_time AS audit_creation_date,
    r.updated_date_time AS audit_update_date,
    r.dsr_closure_date AS audit_closure_date
FROM fact_dsr r
JOIN covered c ON c.dsr_id = r.dsr_id
JOIN rel_dsr_association a ON a.dsr_id = r.dsr_id
LEFT JOIN inventory s ON s.kind = 'submission' AND s.item_id = r.source_id
LEFT JOIN inventory m ON m.kind = 'model' AND m.item_id = c.model_id
LEFT JOIN rel_dsr_platform p ON p.dsr_id = r.dsr_id
LEFT JOIN inventory i ON i.kind = 'implementation' AND i.item_id = p.fact_sys_id
LEFT JOIN ref_codes y ON y.kind = 'system' AND y.code_id = i.sys_id
LEFT JOIN ref_codes t ON t.kind = 'dsr_status' AND t.code_id = r.dsr_status_id
LEFT JOIN ref_user_base u ON u.user_id = r.dsr_reviewer_id
WHERE r.is_active = '1' AND a.is_active = '1' AND a.model_id IN (c.model_id, s.model_id)
