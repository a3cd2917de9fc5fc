SELECT DISTINCT
    task_user_id,
    task_id,
    user_id,
    CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN task_id IN (SELECT task_id FROM fact_task) THEN 'unknown_task_type'
        ELSE 'unknown_task'
    END AS reason
FROM rel_task_user ANTI JOIN $task_report USING (task_user_id)
