WITH RECURSIVE edges AS (FROM $model_edges),
paths (ancestor_id, descendant_id, hops) USING KEY (ancestor_id, descendant_id) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.ancestor_id, dst, p.hops + 1
    FROM paths p
    JOIN edges ON src = p.descendant_id
    ANTI JOIN recurring.paths known
        ON known.ancestor_id = p.ancestor_id AND known.descendant_id = dst
)
FROM paths
WHERE ancestor_id <> descendant_id
