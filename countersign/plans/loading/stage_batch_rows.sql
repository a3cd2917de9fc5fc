SELECT target_id, NULL::BIGINT AS user_id, unnest(batch_rows, recursive := true), file_id
FROM release_files
