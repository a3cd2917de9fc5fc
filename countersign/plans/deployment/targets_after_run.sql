-- The targets table as one deployment leaves it, with that run's figures.
SELECT
    s.*,
    t.requested_version,
    l.version_logs,
    coalesce(l.ledger_entries, 0) AS ledger_entries,
    l.ledger_cursor,
    coalesce(u.rows_loaded, 0) AS rows_loaded,
    coalesce(u.last_key, t.last_identity, 0) AS last_identity
FROM deploy_targets t
JOIN $deploy_version s USING (target_id)
LEFT JOIN (
    SELECT
        target_id,
        list({'version_no': version_no, 'last_executed': e.last_executed}) AS version_logs,
        count(*) AS ledger_entries,
        max(e.last_executed) FILTER (version_no = lower(requested_version)) AS ledger_cursor
    FROM $deploy_ledger_upsert e JOIN deploy_targets USING (target_id)
    GROUP BY target_id
) l USING (target_id)
LEFT JOIN (
    SELECT target_id, count(*) AS rows_loaded, max(user_id) AS last_key
    FROM $deploy_load_rows
    GROUP BY target_id
) u USING (target_id)
