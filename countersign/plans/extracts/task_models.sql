SELECT
    task_id,
    generic_type,
    CASE
        WHEN generic_type IN ('CUS', 'CUS Submission') THEN tool.model_id
        WHEN generic_type = 'CUS RAI' THEN act.model_id
        WHEN generic_type = 'OI' THEN pick.model_id
        ELSE model.item_id
    END AS model_id
FROM fact_task
LEFT JOIN inventory tool ON tool.kind = 'cus' AND tool.item_id = tool_id
LEFT JOIN inventory model ON model.kind = 'model' AND model.item_id = tool_id
LEFT JOIN $action_task_tools act USING (task_id)
LEFT JOIN $submission_first_models pick ON submission_id = tool_id
