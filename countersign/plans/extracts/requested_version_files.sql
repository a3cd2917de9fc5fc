SELECT t.target_id, lower(requested_version) AS version_no, count(file_id) AS file_count
FROM deploy_targets t
LEFT JOIN $versioned_files f
    ON f.target_id = t.target_id AND f.version_no = lower(requested_version)
GROUP BY t.target_id, requested_version
