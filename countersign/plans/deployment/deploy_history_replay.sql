WITH requests AS (
    SELECT target_id, unnest(past_requests, recursive := true) FROM deploy_targets
), seen AS (
    SELECT
        f.file_id,
        f.target_id,
        f.version_no,
        lower(prefix) AS prefix,
        min(requested_at) AS seen_at
    FROM $versioned_files f
    LEFT JOIN requests r
        ON r.target_id = f.target_id
        AND lower(r.version_no) = f.version_no
        AND r.requested_at >= f.arrived_at
    WHERE runnable
    GROUP BY ALL
)
SELECT
    file_id,
    target_id,
    CASE
        WHEN seen_at IS NULL THEN 'waiting'
        WHEN prefix <= '0' OR EXISTS (
            FROM seen earlier
            WHERE earlier.target_id = f.target_id
                AND earlier.version_no = f.version_no
                AND earlier.seen_at < f.seen_at
                AND earlier.prefix >= f.prefix
        ) THEN 'skipped'
        ELSE 'applied'
    END AS outcome,
    seen_at
FROM seen f
