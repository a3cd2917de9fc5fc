SELECT
    file_id,
    arrived_at,
    strftime(arrived_at, '%b ')
        || lpad(strftime(arrived_at, '%-d %Y'), 7, ' ')
        || lpad(strftime(arrived_at, '%-I:%M%p'), 8, ' ') AS arrived_text
FROM release_files
