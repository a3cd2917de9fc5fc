WITH delivered (table_name, old_id, dsr_id, dated) AS (
    SELECT 'fact_dsr', dsr_id, dsr_id, audit_created_date_time FROM fact_dsr
    UNION ALL
    SELECT 'rel_dsr_association', id, dsr_id, association_date FROM rel_dsr_association
    UNION ALL
    SELECT 'rel_dsr_platform', id, dsr_id, association_date FROM rel_dsr_platform
    UNION ALL
    SELECT 'rel_dsr_ims_association', dsr_ims_association_id, dsr_id, association_date
    FROM rel_dsr_ims_association
), keyed AS (
    SELECT
        table_name,
        old_id,
        dsr_id,
        least(greatest(year(dated), year(audit_created_date_time), 2022) - 2021, 3)::INT AS load_no,
        (row_number() OVER (PARTITION BY table_name ORDER BY load_no, old_id))::DECIMAL(24, 0)
            AS new_id
    FROM delivered JOIN fact_dsr USING (dsr_id)
)
SELECT k.table_name, k.old_id, k.new_id, k.load_no, review.new_id AS new_dsr_id
FROM keyed k JOIN keyed review ON review.table_name = 'fact_dsr' AND review.old_id = k.dsr_id
