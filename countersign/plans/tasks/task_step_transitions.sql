WITH moves AS (
    SELECT
        generic_id,
        lag(task_type_id) OVER steps AS from_type_id,
        task_type_id AS to_type_id,
        trunc(epoch(start_date - lag(end_date) OVER steps))::BIGINT AS wait
    FROM fact_task
    WHERE generic_type = 'DSR'
        AND generic_id IS NOT NULL
        AND task_type_id IS NOT NULL
        AND start_date IS NOT NULL
    WINDOW steps AS (PARTITION BY generic_id ORDER BY start_date, task_id)
)
SELECT
    from_type_id,
    to_type_id,
    count(*) AS transitions,
    count(DISTINCT generic_id) AS reviews,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds
FROM moves
WHERE from_type_id IS NOT NULL
GROUP BY from_type_id, to_type_id
