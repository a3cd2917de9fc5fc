WITH deployed AS (
    SELECT t.*, l.version_no AS logged_version, l.last_executed AS logged_cursor
    FROM deploy_targets t
    LEFT JOIN $delivered_ledger l
        ON l.target_id = t.target_id AND l.version_no = lower(t.current_version)
    WHERE t.current_version <> '0'
)
SELECT target_id, 'no_ledger_entry' AS finding, current_version
FROM deployed
WHERE logged_version IS NULL
UNION
SELECT target_id, 'cursor_differs', current_version
FROM deployed
WHERE logged_version IS NOT NULL AND lower(logged_cursor) IS DISTINCT FROM lower(last_executed)
UNION
SELECT target_id, 'empty_cursor', current_version
FROM (SELECT target_id, current_version, unnest(version_logs) AS entry FROM deployed)
WHERE entry.version_no IS NOT NULL AND coalesce(entry.last_executed, '') = ''
UNION
SELECT target_id, 'last_run_failed', current_version
FROM deployed
WHERE last_message ILIKE 'error:%'
