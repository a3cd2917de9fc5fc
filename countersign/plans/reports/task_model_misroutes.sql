SELECT t.task_id, t.generic_type, m.item_id AS reported_model_id, c.model_id AS subject_model_id
FROM fact_task t
LEFT JOIN inventory m ON m.kind = 'model' AND m.item_id = t.tool_id
LEFT JOIN inventory c
    ON c.kind = 'cus' AND c.item_id = if(t.generic_type = 'CUS CR', t.tool_id, NULL)
WHERE t.generic_type IN ('CUS CR', 'Attestation', 'EST MIDC')
    AND m.item_id IS DISTINCT FROM c.model_id
