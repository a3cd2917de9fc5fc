SELECT DISTINCT ON (link.ref_id)
    link.ref_id AS submission_id, model.item_id AS model_id, model.item_name AS model_name
FROM inventory link
JOIN inventory model ON model.kind = 'model' AND model.item_id = link.model_id
WHERE link.kind = 'oi' AND link.ref_id IS NOT NULL
ORDER BY model.item_id
