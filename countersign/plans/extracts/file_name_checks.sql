SELECT
    file_id,
    regexp_matches(coalesce(version_no, ''), '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AS valid_version,
    regexp_matches(prefix, '[0-9]') AS valid_prefix
FROM $validate_manifest
