WITH people AS (
    SELECT DISTINCT last_name, first_name
    FROM $stage_batch_rows
    WHERE length(first_name) <= 250 AND length(last_name) <= 250 AND length(email_id) <= 250
)
FROM ref_user_base
UNION ALL BY NAME
SELECT
    (SELECT coalesce(max(user_id), 0) FROM ref_user_base)
        + row_number() OVER (ORDER BY last_name, first_name) AS user_id,
    *
FROM people
