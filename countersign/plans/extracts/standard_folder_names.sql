SELECT DISTINCT target_id, folder, regexp_replace(folder, '^[^-]*', 'version') AS standard_name
FROM $versioned_files
