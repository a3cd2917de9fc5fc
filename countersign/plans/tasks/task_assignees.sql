SELECT
    task_id,
    count(DISTINCT user_id) AS assignee_count,
    string_agg(DISTINCT name, ' | ' ORDER BY name) AS assignees
FROM fact_task
LEFT JOIN rel_task_user USING (task_id)
LEFT JOIN $shown_user_names USING (user_id)
GROUP BY task_id
