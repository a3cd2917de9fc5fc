SELECT task_user_id, user_id, task_id, task_type_id, code_name AS task_type_name
FROM rel_task_user
JOIN fact_task USING (task_id)
JOIN ref_codes ON kind = 'task_type' AND code_id = task_type_id
