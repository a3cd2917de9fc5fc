WITH own AS (
    SELECT target_id, lower(current_version) AS version_no, last_executed
    FROM deploy_targets
    WHERE current_version <> '0'
)
SELECT
    target_id,
    version_no,
    if(own.target_id IS NULL, logged.last_executed, own.last_executed) AS last_executed
FROM $delivered_ledger logged FULL JOIN own USING (target_id, version_no)
