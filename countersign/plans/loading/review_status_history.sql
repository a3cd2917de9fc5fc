WITH changes AS (
    FROM $valid_records
    WHERE updated_date_time IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY dsr_id, updated_date_time)
), starts AS (
    FROM changes
    WINDOW history AS (PARTITION BY dsr_id ORDER BY updated_date_time)
    QUALIFY row_number() OVER history = 1
        OR dsr_status_id IS DISTINCT FROM lag(dsr_status_id) OVER history
)
SELECT
    dsr_id,
    (row_number() OVER periods)::INT AS period_no,
    dsr_status_id,
    updated_date_time AS valid_from,
    lead(updated_date_time) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY dsr_id ORDER BY updated_date_time)
