SELECT dsr_id, c.model_id, id AS association_id, entity_type, entity_id
FROM fact_dsr r
JOIN $review_coverage c USING (dsr_id)
JOIN $active_associations a USING (dsr_id)
LEFT JOIN inventory s ON kind = 'submission' AND item_id = source_id
WHERE r.is_active = '1' AND a.model_id IN (c.model_id, s.model_id)
