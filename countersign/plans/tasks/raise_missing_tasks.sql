WITH steps AS (
    SELECT *, row_number() OVER (ORDER BY code_id) AS step
    FROM ref_codes
    WHERE kind = 'task_type' AND workflow_type = 'DSR'
), standing AS (
    SELECT
        dsr_id,
        model_id,
        CASE
            WHEN dsr_reviewer_approval_date IS NOT NULL THEN 4
            WHEN actual_deployment_date IS NOT NULL THEN 3
            WHEN dsr_submission_date IS NOT NULL THEN 2
            WHEN audit_created_date_time IS NOT NULL THEN 1
        END AS step,
        coalesce(
            dsr_reviewer_approval_date, actual_deployment_date, dsr_submission_date,
            audit_created_date_time
        ) AS start_date
    FROM fact_dsr
    WHERE is_active = '1' AND dsr_closure_date IS NULL
)
SELECT
    (SELECT coalesce(max(task_id), 0) FROM fact_task) + row_number() OVER (ORDER BY dsr_id)
        AS task_id,
    code_id AS task_type_id,
    'DSR' AS generic_type,
    dsr_id AS generic_id,
    model_id AS tool_id,
    start_date,
    if(is_computed = 'Y', NULL, start_date + to_days(timeline_days)) AS due_date
FROM standing JOIN steps USING (step)
WHERE NOT EXISTS (
    FROM fact_task t
    WHERE t.generic_type = 'DSR' AND t.generic_id = dsr_id AND t.task_type_id = code_id
)
