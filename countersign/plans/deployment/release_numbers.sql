-- The three numbers of every version text that has them.
SELECT
    version,
    string_split(regexp_extract(version, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'), '.')::INT[]
        AS release
FROM (
    SELECT lower(string_split(folder, '-')[2]) AS version FROM release_files
    UNION SELECT lower(requested_version) FROM deploy_targets
    UNION SELECT lower(current_version) FROM deploy_targets
)
WHERE regexp_matches(version, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
