SELECT file_id, folder, file_name, version_no, prefix
FROM release_files JOIN $validate_manifest USING (file_id)
