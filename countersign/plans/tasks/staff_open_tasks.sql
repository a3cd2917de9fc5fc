WITH held AS (
    SELECT task_id, role_type_code, min(user_id) AS user_id
    FROM rel_task_user
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), roles AS (
    SELECT DISTINCT
        code_id AS task_type_id,
        trim(unnest(string_split(task_recipient, ',')), ' ') AS role_type_code
    FROM ref_codes
    WHERE kind = 'task_type'
), staffed AS (
    SELECT t.task_id, r.role_type_code, p.task_id AS from_task_id, p.user_id
    FROM fact_task t
    JOIN roles r USING (task_type_id)
    ANTI JOIN held h ON h.task_id = t.task_id AND h.role_type_code = r.role_type_code
    LEFT JOIN (FROM fact_task JOIN held USING (task_id)) p
        ON p.generic_type = t.generic_type
        AND p.tool_id = t.tool_id
        AND p.role_type_code = r.role_type_code
        AND p.start_date <= t.start_date
    WHERE t.end_date IS NULL AND r.role_type_code != ''
    QUALIFY row_number() OVER (
        PARTITION BY t.task_id, r.role_type_code ORDER BY p.start_date DESC, p.task_id DESC
    ) = 1
)
SELECT
    *,
    if(
        user_id IS NULL,
        NULL,
        (SELECT coalesce(max(task_user_id), 0) FROM rel_task_user)
            + count(user_id) OVER (ORDER BY task_id, role_type_code)
    ) AS task_user_id
FROM staffed
