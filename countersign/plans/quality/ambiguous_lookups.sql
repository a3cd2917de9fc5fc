SELECT
    'oi_model' AS lookup_name,
    t.tool_id AS key_id,
    count(DISTINCT m.item_id) AS candidates,
    count(DISTINCT t.task_id) AS uses
FROM fact_task t
JOIN inventory o ON o.kind = 'oi' AND o.ref_id = t.tool_id
JOIN inventory m ON m.kind = 'model' AND m.item_id = o.model_id
WHERE t.generic_type = 'OI'
GROUP BY t.tool_id
HAVING candidates > 1
UNION ALL
SELECT 'reviewer', user_id, candidates, count(*)
FROM fact_dsr
JOIN (SELECT user_id, count(*) AS candidates FROM ref_user_base GROUP BY user_id)
    ON user_id = dsr_reviewer_id
WHERE candidates > 1
GROUP BY user_id, candidates
