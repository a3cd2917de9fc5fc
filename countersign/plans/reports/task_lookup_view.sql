-- Every task with the inventory items that it points to. One lookup gives its subject and its
-- model, the other its origin. A task with nothing to look up joins under its own id, which spreads
-- such tasks evenly where a null key would gather them in one partition.
-- Each lookup compares twice: by = Spark sees that it repeats no task and can be left out if
-- unread, and <=> gives it a shuffle of its own, in which a hot key can be split.
-- Each value is a column of its own, so that only those which are read travel on.
WITH items AS (
    SELECT * EXCEPT (model_id), if(kind = 'model', item_id, model_id) AS model_id
    FROM {inventory}
),
subjects AS (
    -- A model is also listed as a namesake of the tools and cycles whose id is misread as its own.
    SELECT
        listed_as AS kind, item_id, item_name, model_id, 1 AS copies, listed_as != kind AS namesake
    FROM items
    LATERAL VIEW explode(if(kind = 'model', array(kind, $misread_kinds), array(kind))) AS listed_as
    WHERE kind IN ('cus', 'attestation', 'midc', 'model')
    UNION ALL
    SELECT action.kind, action.item_id, tool.item_name, tool.model_id, 1, false
    FROM items action
    LEFT JOIN items tool ON tool.kind = 'cus' AND tool.item_id = action.ref_id
    WHERE action.kind = 'cus_rai'
    UNION ALL
    -- A submission may have several models, and the one with the smallest id is shown.
    SELECT link.kind, link.ref_id, model.item_name, model.item_id, 0, false
    FROM items link
    JOIN items model ON model.kind = 'model' AND model.item_id = link.model_id
    WHERE link.kind = 'oi'
),
routed AS (
    SELECT
        *,
        if(generic_type = $tool_action, generic_id, tool_id) AS subject_id,
        if(subject_id IS NULL, NULL, CASE generic_type $subject_kinds ELSE 'model' END)
            AS subject_kind,
        generic_type IN ($misread) AS is_misread,
        if(generic_id IS NULL, NULL, CASE generic_type $origin_kinds END) AS origin_kind
    FROM {tasks}
)
SELECT
    t.*,
    subject_name,
    if(s.copies > 1, printf($complaint, subject_kind, subject_id), NULL) AS subject_complaint,
    if(is_misread, if(namesakes > 0, subject_id, NULL), s.model_id) AS found_model_id,
    CASE
        WHEN is_misread IS NOT TRUE THEN subject_complaint
        WHEN namesakes > 1 THEN printf($complaint, 'model', subject_id)
    END AS model_complaint,
    origin.ref_id AS origin_id,
    origin.ref_type AS origin_type,
    if(o.copies > 1, printf($complaint, origin_kind, generic_id), NULL) AS origin_complaint
FROM routed t
LEFT JOIN (
    SELECT
        kind,
        item_id,
        sum(copies) FILTER (WHERE NOT namesake) AS copies,
        min(model_id) FILTER (WHERE NOT namesake) AS model_id,
        min(if(namesake, NULL, struct(model_id, item_name))).item_name AS subject_name,
        count_if(namesake) AS namesakes
    FROM subjects
    GROUP BY kind, item_id
) s ON s.kind = subject_kind AND s.item_id = nvl2(subject_kind, subject_id, task_id)
    AND s.kind <=> subject_kind
LEFT JOIN (
    SELECT kind, item_id, count(*) AS copies, min(struct(ref_id, ref_type)) AS origin
    FROM items
    WHERE kind IN ('rai', 'rm')
    GROUP BY kind, item_id
) o ON o.kind = origin_kind AND o.item_id = nvl2(origin_kind, generic_id, task_id)
    AND o.kind <=> origin_kind
