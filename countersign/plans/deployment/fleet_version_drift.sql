WITH available AS (
    SELECT DISTINCT target_id, release
    FROM $versioned_files JOIN $release_numbers ON version = version_no
)
SELECT
    target_id,
    array_to_string(own.release, '.') AS current_release,
    array_to_string(max(a.release), '.') AS newest_release,
    count(a.release) FILTER (own.release IS NULL OR a.release > own.release) AS releases_behind
FROM deploy_targets
LEFT JOIN $release_numbers own ON own.version = lower(current_version)
LEFT JOIN available a USING (target_id)
GROUP BY target_id, own.release
