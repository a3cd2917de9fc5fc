SELECT dsr_id, model_id, model_name
FROM (
    SELECT dsr_id, model_id FROM {reviews}
    UNION
    SELECT dsr_id, ims_model_number_child FROM {child_links}
)
LEFT JOIN {models} USING (model_id)
