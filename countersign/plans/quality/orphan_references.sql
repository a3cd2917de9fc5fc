WITH parents (parent, key) AS (
    SELECT kind, item_id FROM inventory
    UNION SELECT kind, code_id FROM ref_codes
    UNION SELECT 'user', user_id FROM ref_user_base
    UNION SELECT 'review', dsr_id FROM fact_dsr
    UNION SELECT 'task', task_id FROM fact_task
), referring (reference_name, parent, ids) AS (
    SELECT 'fact_dsr.model_id', 'model', list(model_id) FROM fact_dsr
    UNION ALL SELECT 'fact_dsr.source_id', 'submission', list(source_id) FROM fact_dsr
    UNION ALL SELECT 'fact_dsr.dsr_status_id', 'dsr_status', list(dsr_status_id) FROM fact_dsr
    UNION ALL SELECT 'fact_dsr.dsr_reviewer_id', 'user', list(dsr_reviewer_id) FROM fact_dsr
    UNION ALL SELECT 'rel_dsr_association.dsr_id', 'review', list(dsr_id) FROM rel_dsr_association
    UNION ALL SELECT 'rel_dsr_platform.dsr_id', 'review', list(dsr_id) FROM rel_dsr_platform
    UNION ALL SELECT 'rel_dsr_platform.fact_sys_id', 'implementation', list(fact_sys_id)
        FROM rel_dsr_platform
    UNION ALL SELECT 'rel_dsr_ims_association.dsr_id', 'review', list(dsr_id)
        FROM rel_dsr_ims_association
    UNION ALL SELECT 'rel_dsr_ims_association.ims_model_number_child', 'model',
        list(ims_model_number_child) FROM rel_dsr_ims_association
    UNION ALL SELECT 'fact_task.task_type_id', 'task_type', list(task_type_id) FROM fact_task
    UNION ALL SELECT 'rel_task_user.task_id', 'task', list(task_id) FROM rel_task_user
    UNION ALL SELECT 'rel_task_user.user_id', 'user', list(user_id) FROM rel_task_user
), orphans AS (
    FROM (SELECT reference_name, parent, unnest(ids) AS key FROM referring)
    ANTI JOIN parents USING (parent, key)
)
SELECT
    reference_name,
    coalesce(len(ids), 0) AS row_count,
    coalesce(len(ids) - list_count(ids), 0) AS null_rows,
    (SELECT count(key) FROM orphans o WHERE o.reference_name = r.reference_name) AS orphan_rows,
    (SELECT count(DISTINCT key) FROM orphans o WHERE o.reference_name = r.reference_name)
        AS orphan_values
FROM referring r
