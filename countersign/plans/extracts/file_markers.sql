SELECT file_id, folder ILIKE 'version-0' AS in_setup_folder, output ILIKE '%msg%' AS failed
FROM release_files JOIN $file_outputs USING (file_id)
