WITH RECURSIVE items AS (
    SELECT *, if(ref_type IN ('RAI', 'RM'), lower(ref_type), NULL) AS origin_kind
    FROM inventory
    WHERE kind IN ('rai', 'rm')
), traced AS (
    SELECT kind, item_id, 0 AS hops, ref_type AS root_type, ref_id AS root_id
    FROM items i
    ANTI JOIN items origin ON origin.kind = i.origin_kind AND origin.item_id = i.ref_id
    UNION ALL
    SELECT i.kind, i.item_id, hops + 1, root_type, root_id
    FROM traced JOIN items i ON traced.kind = i.origin_kind AND traced.item_id = i.ref_id
)
SELECT
    kind,
    item_id,
    CASE
        WHEN hops IS NULL THEN 'cycle'
        WHEN root_id IS NULL OR root_type IS NULL OR root_type IN ('RAI', 'RM') THEN 'broken'
        ELSE 'resolved'
    END AS outcome,
    hops,
    root_type,
    root_id
FROM items LEFT JOIN traced USING (kind, item_id)
