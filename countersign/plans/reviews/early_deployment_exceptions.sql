SELECT
    dsr_id,
    r.model_id,
    actual_deployment_date,
    CASE
        WHEN deployment_prior_to_approval = 'Y' THEN
            CASE
                WHEN trim(coalesce(rationale, ''), ' ') = '' THEN 'no_rationale'
                WHEN mrm_acceptance_of_rationale IS DISTINCT FROM 'Y' THEN 'not_accepted'
            END
        WHEN submission_status IN ('Initial Assessment', 'Model Development', 'Model Validation')
            THEN 'undeclared'
    END AS finding
FROM fact_dsr r LEFT JOIN inventory ON kind = 'submission' AND item_id = source_id
WHERE is_active = '1' AND actual_deployment_date IS NOT NULL AND finding IS NOT NULL
