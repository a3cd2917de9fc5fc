SELECT
    t.target_id,
    requested_version,
    l.version_no IS NOT NULL AS in_ledger,
    coalesce(
        if(lower(current_version) = lower(requested_version), t.last_executed, l.last_executed), '0'
    ) AS start_cursor
FROM deploy_targets t
LEFT JOIN $delivered_ledger l
    ON l.target_id = t.target_id AND l.version_no = lower(requested_version)
