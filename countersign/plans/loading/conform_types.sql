WITH records AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM dsr_inbox
), cells AS (
    SELECT
        *,
        CASE
            WHEN name IN ('dsr_id', 'model_id', 'dsr_status_id')
                THEN regexp_full_match(raw, '-?[0-9]{1,24}')
            WHEN name = 'dsr_title' THEN length(raw) <= 500
            WHEN name = 'rationale' THEN length(raw) <= 1000
            WHEN name = 'is_active' THEN length(raw) <= 1
            ELSE coalesce(
                strftime(try_cast(raw[:19] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = raw[:19]
                    AND regexp_full_match(raw[20:], '(\.[0-9]+)?')
                    AND raw >= '0001'
                    AND raw < '9999-12-31 23:59:59.5',
                false
            )
        END AS fits,
        try_cast(raw AS DECIMAL(24, 0)) AS id,
        date_trunc('second', try_cast(raw[:21] AS TIMESTAMP) + INTERVAL 500 MILLISECOND) AS moment,
        list_position(
            [
                'dsr_id', 'model_id', 'dsr_title', 'rationale', 'target_deployment_date',
                'updated_date_time', 'is_active', 'dsr_status_id'
            ],
            name
        ) AS place
    FROM records UNPIVOT (raw FOR name IN (COLUMNS(* EXCLUDE (record_id))))
)
SELECT
    record_id,
    max(id) FILTER (fits AND name = 'dsr_id') AS dsr_id,
    max(id) FILTER (fits AND name = 'model_id') AS model_id,
    max(raw) FILTER (fits AND name = 'dsr_title') AS dsr_title,
    max(raw) FILTER (fits AND name = 'rationale') AS rationale,
    max(moment) FILTER (fits AND name = 'target_deployment_date') AS target_deployment_date,
    max(moment) FILTER (fits AND name = 'updated_date_time') AS updated_date_time,
    max(raw) FILTER (fits AND name = 'is_active') AS is_active,
    max(id) FILTER (fits AND name = 'dsr_status_id') AS dsr_status_id,
    coalesce(string_agg(name, ',' ORDER BY place) FILTER (NOT fits), '') AS violations
FROM records LEFT JOIN cells USING (record_id)
GROUP BY record_id
