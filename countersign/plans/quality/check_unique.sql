WITH keys (table_name, key_value, is_stored) AS (
    SELECT 'fact_dsr', try_cast(dsr_id AS DECIMAL(24, 0)), false
    FROM dsr_inbox
    WHERE regexp_full_match(dsr_id, '-?[0-9]{1,24}')
    UNION ALL SELECT 'fact_dsr', dsr_id, true FROM fact_dsr
    UNION ALL SELECT 'ref_user_base', user_id, true FROM ref_user_base
    UNION ALL SELECT 'rel_task_user', task_user_id, true FROM rel_task_user
)
SELECT
    table_name,
    key_value,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS incoming_rows
FROM keys
GROUP BY ALL
HAVING count(*) > 1
