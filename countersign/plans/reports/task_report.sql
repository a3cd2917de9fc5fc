SELECT
    t.start_date, t.end_date, t.due_date, t.generic_id, t.generic_type, t.tool_id, a.status,
    k.code_id AS task_type_id1, k.tool_type, k.workflow_name, k.workflow_type,
    k.code_name AS task_type_name, k.task_recipient, k.timeline_days, k.task_type_desc,
    a.user_id, n.assigned_user, a.role_type_code, a.task_user_status, t.task_id, t.task_type_id,
    a.task_user_id, s.tool_name, m.model_id, o.mrf_source_id, o.mrf_source_type
FROM rel_task_user a
JOIN fact_task t ON t.task_id = a.task_id
JOIN ref_codes k ON k.kind = 'task_type' AND k.code_id = t.task_type_id
JOIN $task_subjects s ON s.task_id = t.task_id
JOIN $task_models m ON m.task_id = t.task_id
JOIN $task_origins o ON o.task_id = t.task_id
LEFT JOIN $combined_user_names n ON n.user_id = a.user_id
WHERE a.user_id IS NOT NULL
