-- Tasks get their types and items before the assignments repeat them. The names are compared
-- twice, like the items, so that Spark leaves them out if unread and can split a busy user.
SELECT
    start_date,
    end_date,
    due_date,
    generic_id,
    generic_type,
    tool_id,
    status,
    task_type_id1,
    tool_type,
    workflow_name,
    workflow_type,
    task_type_name,
    task_recipient,
    timeline_days,
    task_type_desc,
    a.user_id,
    assigned_user,
    role_type_code,
    task_user_status,
    a.task_id,
    task_type_id,
    task_user_id,
    $looked_up_columns
FROM {assignments} a
LEFT JOIN ($assignee_names) u ON u.user_id = a.user_id AND u.user_id <=> a.user_id
JOIN ($described_tasks) t ON t.task_id = a.task_id
WHERE a.user_id IS NOT NULL
