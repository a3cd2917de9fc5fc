SELECT DISTINCT
    record_id,
    concat_ws(
        ',',
        if(dsr_id IS NULL, 'dsr_id', NULL),
        if(model_id IS NULL, 'model_id', NULL),
        if(dsr_title IS NULL, 'dsr_title', NULL),
        if(is_active IS NULL, 'is_active', NULL)
    ) AS missing_columns,
    len(string_split(missing_columns, ','))::INT AS missing_count
FROM dsr_inbox
WHERE missing_columns <> ''
