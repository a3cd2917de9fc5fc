-- The distinct active links between two different models.
SELECT DISTINCT ims_model_number_parent AS src, ims_model_number_child AS dst
FROM rel_dsr_ims_association
WHERE is_active = '1' AND ims_model_number_parent <> ims_model_number_child
