SELECT dsr_id, model_id FROM fact_dsr
UNION
SELECT dsr_id, ims_model_number_child FROM rel_dsr_ims_association
