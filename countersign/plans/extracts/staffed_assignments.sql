SELECT * FROM rel_task_user WHERE user_id IS NOT NULL
