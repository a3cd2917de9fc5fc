WITH reviews AS (
    SELECT
        dsr_id,
        model_id,
        audit_created_date_time AS created,
        coalesce(dsr_closure_date, 'infinity') AS closed
    FROM fact_dsr
    WHERE is_active = '1' AND audit_created_date_time IS NOT NULL
)
SELECT r.dsr_id, r.model_id, count(other.dsr_id) AS others_open
FROM reviews r
LEFT JOIN reviews other
    ON other.model_id = r.model_id
    AND other.dsr_id <> r.dsr_id
    AND other.created <= r.created
    AND other.closed > r.created
GROUP BY ALL
