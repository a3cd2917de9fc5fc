-- Each target's first ledger entry per lower-cased version.
SELECT target_id, lower(entry.version_no) AS version_no, entry.last_executed AS last_executed
FROM (
    SELECT target_id, unnest(version_logs) AS entry, generate_subscripts(version_logs, 1) AS place
    FROM deploy_targets
)
WHERE entry.version_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target_id, lower(entry.version_no) ORDER BY place) = 1
