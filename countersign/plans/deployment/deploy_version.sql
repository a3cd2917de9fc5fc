SELECT
    target_id,
    file_count > 0 AS found,
    coalesce(if(found, t.current_version, t.previous_version), '0') AS previous_version,
    coalesce(if(found, t.requested_version, t.current_version), '0') AS current_version,
    coalesce(end_cursor, if(found, start_cursor, t.last_executed), '0') AS last_executed,
    coalesce(end_message, t.last_message, '') AS last_message,
    coalesce(e.files_run, 0) AS files_run
FROM deploy_targets t
JOIN $requested_version_files USING (target_id)
JOIN $start_cursors USING (target_id)
LEFT JOIN $end_cursors e USING (target_id)
