SELECT
    file_id,
    f.target_id,
    start_cursor,
    prefix,
    row_number() OVER (PARTITION BY f.target_id ORDER BY lower(prefix), lower(file_name), file_id)
        AS run_order
FROM $versioned_files f
JOIN $start_cursors c ON c.target_id = f.target_id AND lower(c.requested_version) = f.version_no
WHERE runnable AND lower(prefix) > lower(start_cursor)
