WITH images AS (
    FROM $valid_records
    UNION ALL BY NAME
    FROM fact_dsr
)
SELECT
    dsr_id, model_id, dsr_title, rationale, target_deployment_date, updated_date_time, is_active,
    dsr_status_id,
    CASE
        WHEN record_id IS NULL THEN 'kept'
        WHEN dsr_id IN (SELECT dsr_id FROM fact_dsr) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM images
QUALIFY row_number() OVER (
    PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST, record_id DESC NULLS LAST
) = 1
