SELECT
    file_id,
    target_id,
    first_value(file_id) OVER (same_content ORDER BY arrived_at, file_id) AS original_file_id,
    count(*) OVER same_content AS group_size
FROM release_files
WHERE len(batch_rows) > 0
WINDOW same_content AS (PARTITION BY target_id, batch_rows)
QUALIFY file_id <> original_file_id
