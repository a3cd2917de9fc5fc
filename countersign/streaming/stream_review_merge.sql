SELECT dsr_id, * EXCLUDE (dsr_id)
FROM $valid_records
QUALIFY row_number() OVER (
    PARTITION BY dsr_id ORDER BY updated_date_time DESC NULLS LAST, record_id DESC
) = 1
