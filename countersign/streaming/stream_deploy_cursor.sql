SELECT
    target_id,
    version_no,
    count(*) AS file_count,
    count(*) FILTER (failed) AS failed_files,
    last(prefix ORDER BY lower(prefix), lower(file_name), file_id) AS last_executed,
    last(failed ORDER BY lower(prefix), lower(file_name), file_id) AS last_failed
FROM $versioned_files
WHERE runnable
GROUP BY target_id, version_no
