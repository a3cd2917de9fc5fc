SELECT target_id, folder, file_id, file_name, arrived_at
FROM release_files
QUALIFY row_number() OVER (PARTITION BY target_id, folder ORDER BY lower(file_name), file_id) = 1
