SELECT
    file_id,
    target_id,
    version_no,
    row_number() OVER (
        PARTITION BY target_id
        ORDER BY own.release, version_no, lower(prefix), lower(file_name), file_id
    ) AS run_order
FROM $versioned_files f
JOIN deploy_targets t USING (target_id)
JOIN $release_numbers own ON own.version = f.version_no
JOIN $release_numbers goal ON goal.version = lower(t.requested_version)
LEFT JOIN $delivered_ledger l USING (target_id, version_no)
WHERE runnable
    AND own.release <= goal.release
    AND lower(prefix) > lower(coalesce(l.last_executed, '0'))
