WITH files AS (
    SELECT
        *,
        nullif(regexp_extract(lower(message), 'msg ([0-9]+)', 1), '') AS code,
        count(*) OVER (PARTITION BY version_no) AS version_files
    FROM $versioned_files
)
SELECT
    version_no,
    coalesce(code, 'none') AS error_code,
    count(*) AS failed_files,
    count(DISTINCT target_id) AS targets,
    min(arrived_at) AS first_arrived_at,
    count(*) / max(version_files) AS share_of_version
FROM files
WHERE failed
GROUP BY ALL
