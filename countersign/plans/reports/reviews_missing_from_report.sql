SELECT
    dsr_id,
    model_id,
    CASE
        WHEN is_active <> '1' THEN 'inactive'
        WHEN dsr_id NOT IN (SELECT dsr_id FROM rel_dsr_association) THEN 'no_association'
        WHEN dsr_id NOT IN (SELECT dsr_id FROM rel_dsr_association WHERE is_active = '1')
            THEN 'no_active_association'
        ELSE 'no_model_match'
    END AS reason
FROM fact_dsr
WHERE dsr_id NOT IN (SELECT dsr_id FROM $signoff_report)
