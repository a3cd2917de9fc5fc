SELECT r.dsr_id, dsr_title, id AS association_id, entity_type, entity_id
FROM fact_dsr r LEFT JOIN rel_dsr_association a ON a.dsr_id = r.dsr_id AND a.is_active = '1'
