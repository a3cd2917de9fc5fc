WITH events AS (
    SELECT user_id, unnest([start_date, end_date]) AS moment, unnest([1, -1]) AS change
    FROM $held_tasks
    WHERE coalesce(end_date, 'infinity') > start_date
), loads AS (
    SELECT user_id, moment, sum(change) OVER (PARTITION BY user_id ORDER BY moment) AS running
    FROM events
    WHERE moment IS NOT NULL
)
SELECT
    user_id,
    max(running)::BIGINT AS peak_tasks,
    first(moment ORDER BY running DESC, moment) AS peak_at
FROM loads
GROUP BY user_id
