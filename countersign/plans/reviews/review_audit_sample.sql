SELECT dsr_id, dsr_status_id, model_id, count(*) OVER (PARTITION BY dsr_status_id) AS group_size
FROM fact_dsr
WHERE is_active = '1'
QUALIFY row_number() OVER (PARTITION BY dsr_status_id ORDER BY sha256('audit:' || dsr_id))
    <= ceil(group_size / 20)
