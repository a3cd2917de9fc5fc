SELECT
    submission_id,
    s.model_id,
    submission_status,
    min(mrm_acknowledgement) FILTER (is_active = '1') AS dsr_acknowledged
FROM $add_column s
LEFT JOIN fact_dsr ON source_id = submission_id
LEFT JOIN $review_approvals USING (dsr_id)
GROUP BY ALL
