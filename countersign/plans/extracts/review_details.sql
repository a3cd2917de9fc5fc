SELECT
    dsr_id,
    code_name AS dsr_status,
    full_name AS dsr_reviewer_name,
    s.submission_status,
    m.item_name AS model_name
FROM fact_dsr r
LEFT JOIN ref_codes c ON c.kind = 'dsr_status' AND code_id = dsr_status_id
LEFT JOIN ref_user_base ON user_id = dsr_reviewer_id
LEFT JOIN inventory s ON s.kind = 'submission' AND s.item_id = source_id
LEFT JOIN inventory m ON m.kind = 'model' AND m.item_id = r.model_id
