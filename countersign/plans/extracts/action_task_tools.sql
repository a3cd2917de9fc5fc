SELECT task_id, generic_id, tool.item_name AS tool_name, tool.model_id
FROM fact_task
LEFT JOIN inventory act ON act.kind = 'cus_rai' AND act.item_id = generic_id
LEFT JOIN inventory tool ON tool.kind = 'cus' AND tool.item_id = act.ref_id
WHERE generic_type = 'CUS RAI'
