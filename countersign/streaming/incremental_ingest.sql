SELECT
    file_id,
    generate_subscripts(batch_rows, 1)::INT AS row_no,
    target_id,
    version_no,
    unnest(batch_rows, recursive := true)
FROM $versioned_files JOIN deploy_targets USING (target_id)
WHERE runnable AND version_no = lower(requested_version)
