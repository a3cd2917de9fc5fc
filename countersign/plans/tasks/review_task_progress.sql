SELECT
    dsr_id,
    count(task_id) AS tasks,
    count(task_id) FILTER (end_date IS NULL) AS open_tasks,
    count(task_type_id) - count(DISTINCT task_type_id) AS repeated_steps,
    first(task_id ORDER BY start_date DESC NULLS LAST, task_id DESC) FILTER (end_date IS NULL)
        AS current_task_id,
    dsr_closure_date IS NOT NULL AND open_tasks > 0 AS left_open
FROM fact_dsr LEFT JOIN fact_task ON generic_type = 'DSR' AND generic_id = dsr_id
WHERE is_active = '1'
GROUP BY dsr_id, dsr_closure_date
