WITH starts AS (
    SELECT
        target_id,
        lower(requested_version) AS version_no,
        if(regexp_full_match(start_cursor, '[0-9]{1,18}'), start_cursor, '0')::BIGINT
            AS start_cursor
    FROM $start_cursors
), pending AS (
    SELECT
        f.*,
        coalesce(number < min(number) FILTER (failed) OVER (PARTITION BY target_id), true)
            AS applied
    FROM $versioned_files f JOIN starts USING (target_id, version_no)
    WHERE number > start_cursor
)
SELECT
    target_id,
    start_cursor,
    coalesce(max(number) FILTER (applied), start_cursor) AS end_cursor,
    count(*) FILTER (applied) AS files_applied,
    count(*) FILTER (NOT applied) AS files_left,
    first(file_id ORDER BY number, lower(file_name), file_id) FILTER (failed) AS failed_file_id
FROM starts LEFT JOIN pending USING (target_id)
GROUP BY target_id, start_cursor
