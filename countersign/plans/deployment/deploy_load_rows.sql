WITH elements AS (
    SELECT
        f.target_id,
        file_id,
        run_order,
        generate_subscripts(batch_rows, 1) AS row_no,
        unnest(batch_rows, recursive := true)
    FROM $pending_batches JOIN $versioned_files f USING (file_id)
    WHERE NOT failed
)
SELECT
    target_id,
    coalesce(last_identity, 0)
        + row_number() OVER (PARTITION BY target_id ORDER BY run_order, row_no) AS user_id,
    first_name,
    last_name,
    email_id,
    file_id
FROM elements JOIN deploy_targets USING (target_id)
WHERE length(first_name) <= 250 AND length(last_name) <= 250 AND length(email_id) <= 250
