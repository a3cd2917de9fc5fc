WITH created AS (
    SELECT target_id, file_name AS setup_file, arrived_text
    FROM release_files
    JOIN $file_arrival_texts USING (file_id)
    JOIN deploy_targets USING (target_id)
    WHERE current_version IS NULL AND lower(folder) = 'version-0'
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY lower(file_name), file_id) = 1
)
SELECT
    target_id,
    if(current_version IS NULL, 'no_script', 'kept') AS action,
    NULL::VARCHAR AS setup_file,
    previous_version,
    current_version,
    last_executed,
    created_text,
    last_message
FROM deploy_targets ANTI JOIN created USING (target_id)
UNION ALL
SELECT target_id, 'created', setup_file, '0', '0', '0', arrived_text, '' FROM created
