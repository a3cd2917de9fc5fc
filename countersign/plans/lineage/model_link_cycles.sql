WITH paths AS (FROM $model_descendants)
SELECT
    down.ancestor_id AS model_id,
    least(down.ancestor_id, min(down.descendant_id)) AS group_id,
    count(*) + 1 AS group_size
FROM paths down
JOIN paths up ON up.ancestor_id = down.descendant_id AND up.descendant_id = down.ancestor_id
GROUP BY down.ancestor_id
