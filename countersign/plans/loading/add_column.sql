SELECT item_id AS submission_id, model_id, submission_status, NULL::VARCHAR AS dsr_acknowledged
FROM inventory
WHERE kind = 'submission'
