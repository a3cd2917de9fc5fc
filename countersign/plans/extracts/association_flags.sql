SELECT
    dsr_id,
    a.model_id,
    association_id,
    if(s.model_id = a.model_id AND item_id = entity_id, 'Y', 'N') AS is_source,
    if(
        submission_status IN ('Initial Assessment', 'Model Development', 'Model Validation'),
        'Y', 'N'
    ) AS entity_in_progress
FROM $shown_associations a
JOIN fact_dsr USING (dsr_id)
LEFT JOIN inventory s ON kind = 'submission' AND item_id = source_id
