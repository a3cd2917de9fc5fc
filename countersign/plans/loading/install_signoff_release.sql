SELECT 'fact_dsr' AS table_name, count(*) AS row_count, NULL::BIGINT AS changed_rows FROM fact_dsr
UNION ALL SELECT 'rel_dsr_association', count(*), NULL FROM rel_dsr_association
UNION ALL SELECT 'rel_dsr_platform', count(*), NULL FROM rel_dsr_platform
UNION ALL SELECT 'rel_dsr_ims_association', count(*), NULL FROM rel_dsr_ims_association
UNION ALL SELECT 'ref_dsr_status', count(code_name), NULL FROM ref_codes WHERE kind = 'dsr_status'
UNION ALL SELECT 'ref_task_type', count(*), NULL FROM ref_codes WHERE kind = 'task_type'
UNION ALL SELECT 'fact_implementation_system', count(*), count(*) FROM $backfill_column
UNION ALL SELECT 'fact_submission', count(*), count(*) FROM $add_column
