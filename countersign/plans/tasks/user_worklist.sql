SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY due_date NULLS LAST, task_id)::INT AS list_no,
    task_id,
    due_date,
    code_name AS task_type_name
FROM $held_tasks LEFT JOIN ref_codes ON kind = 'task_type' AND code_id = task_type_id
WHERE end_date IS NULL
QUALIFY list_no <= 5
