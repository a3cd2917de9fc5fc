WITH requests AS MATERIALIZED (
    SELECT
        target_id,
        any_value(requested_version) AS own,
        max(version_no) FILTER (version_no IS DISTINCT FROM lower(requested_version)) AS other
    FROM deploy_targets LEFT JOIN $versioned_files USING (target_id)
    GROUP BY target_id
), first_run AS MATERIALIZED (
    SELECT *, 1 AS run_no FROM $targets_after_run
), second_run AS MATERIALIZED (
    WITH deploy_targets AS (
        SELECT r.* EXCLUDE (found) REPLACE (other AS requested_version)
        FROM first_run r JOIN requests USING (target_id)
    )
    SELECT *, 2 AS run_no FROM $targets_after_run
), third_run AS (
    WITH deploy_targets AS (
        SELECT r.* EXCLUDE (found) REPLACE (own AS requested_version)
        FROM second_run r JOIN requests USING (target_id)
    )
    SELECT *, 3 AS run_no FROM $targets_after_run
)
SELECT
    target_id,
    run_no,
    lower(requested_version) AS version_no,
    found,
    lower(previous_version) AS previous_version,
    lower(current_version) AS current_version,
    lower(last_executed) AS last_executed,
    last_message, files_run, ledger_entries, ledger_cursor, rows_loaded, last_identity
FROM (FROM first_run UNION ALL FROM second_run UNION ALL FROM third_run)
