WITH requests AS (
    SELECT target_id, lower(requested_version) AS version_no, true AS is_next FROM deploy_targets
    UNION ALL
    SELECT target_id, lower(request.version_no), false
    FROM (SELECT target_id, unnest(past_requests) AS request FROM deploy_targets)
)
SELECT target_id, version_no, count(*) AS request_count, bool_or(is_next) AS is_next
FROM requests ANTI JOIN $versioned_files USING (target_id, version_no)
WHERE version_no IS NOT NULL
GROUP BY ALL
