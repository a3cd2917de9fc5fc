-- Each user once with each existing task that they are assigned to.
SELECT DISTINCT user_id, fact_task.*
FROM rel_task_user JOIN fact_task USING (task_id)
WHERE user_id IS NOT NULL
