SELECT
    target_id,
    version_no,
    lower(coalesce(end_cursor, old.last_executed)) AS last_executed,
    CASE
        WHEN end_cursor IS NULL THEN 'kept'
        WHEN old.target_id IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM $delivered_ledger old
FULL JOIN $end_cursors USING (target_id, version_no)
