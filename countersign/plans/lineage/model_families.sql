WITH RECURSIVE links AS (
    SELECT unnest([src, dst]) AS one, unnest([dst, src]) AS other FROM $model_edges
), related (model_id, relative) AS (
    SELECT one, one FROM links
    UNION
    SELECT model_id, other FROM related JOIN links ON one = relative
)
SELECT model_id, min(relative) AS family_id, count(*) AS family_size
FROM related
GROUP BY model_id
