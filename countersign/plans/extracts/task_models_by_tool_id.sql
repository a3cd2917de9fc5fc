SELECT
    task_id,
    tool_id,
    (SELECT item_name FROM inventory WHERE kind = 'model' AND item_id = tool_id) AS tool_name,
    (SELECT item_id FROM inventory WHERE kind = 'model' AND item_id = tool_id) AS model_id
FROM fact_task
