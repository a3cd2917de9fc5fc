SELECT file_id, replace(coalesce(array_to_string(output_lines, ' '), ''), '''', '') AS output
FROM release_files
