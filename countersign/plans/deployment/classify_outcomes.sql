SELECT
    file_id,
    target_id,
    contains(lower(output), 'msg') AS failed,
    if(failed, 'ERROR:' || output, 'SUCCESS') AS message
FROM release_files JOIN $file_outputs USING (file_id)
