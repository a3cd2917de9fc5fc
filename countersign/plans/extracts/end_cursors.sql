SELECT
    f.target_id,
    version_no,
    run_order AS files_run,
    0::BIGINT AS files_left,
    f.prefix AS end_cursor,
    message AS end_message,
    NULL::BIGINT AS failed_file_id
FROM $pending_batches JOIN $versioned_files f USING (file_id)
QUALIFY run_order = count(*) OVER (PARTITION BY f.target_id)
