SELECT
    file_id,
    target_id,
    string_split(folder, '-')[2] AS version_no,
    string_split(file_name, '-')[1] AS prefix,
    CASE
        WHEN lower(folder) = 'version-0' THEN 'bootstrap'
        WHEN version_no IS NULL
            OR NOT regexp_matches(version_no, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
            THEN 'bad_folder'
        WHEN NOT regexp_matches(prefix, '[0-9]') THEN 'bad_file'
        ELSE 'ok'
    END AS label
FROM release_files
