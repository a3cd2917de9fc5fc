-- The files in validly named folders, with everything that other statements read from them.
SELECT
    f.*,
    lower(m.version_no) AS version_no,
    m.prefix,
    m.label = 'ok' AS runnable,
    if(regexp_full_match(m.prefix, '[0-9]{1,18}'), try_cast(m.prefix AS BIGINT), NULL) AS number,
    o.failed,
    o.message
FROM release_files f
JOIN $validate_manifest m USING (file_id)
JOIN $classify_outcomes o USING (file_id)
WHERE m.label IN ('ok', 'bad_file')
