SELECT
    task_id,
    dsr_id,
    model_id,
    task_type_id,
    date_sub('second', audit_created_date_time, start_date) AS wait_seconds
FROM fact_task JOIN fact_dsr ON dsr_id = generic_id
WHERE generic_type = 'DSR'
    AND start_date BETWEEN audit_created_date_time AND audit_created_date_time + INTERVAL 168 HOUR
