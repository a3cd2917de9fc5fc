SELECT id, dsr_id, min(id) OVER same_link AS kept_id, count(*) OVER same_link AS group_size
FROM rel_dsr_association
WHERE is_active = '1'
WINDOW same_link AS (PARTITION BY dsr_id, entity_type, entity_id, model_id)
QUALIFY id <> kept_id
