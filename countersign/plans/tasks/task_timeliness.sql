WITH timed AS (
    SELECT *, if(end_date >= start_date, epoch(end_date - start_date), NULL) AS taken
    FROM fact_task JOIN ref_codes ON kind = 'task_type' AND code_id = task_type_id
    WHERE start_date IS NOT NULL
)
SELECT
    task_type_id,
    date_trunc('month', start_date)::DATE AS start_month,
    count(*) AS tasks,
    count(taken) AS finished,
    count(taken) FILTER (end_date > due_date) AS late,
    count(*) FILTER (is_computed IS DISTINCT FROM 'Y' AND taken > timeline_days * 86400.0)
        AS over_timeline,
    avg(taken) / 3600 AS mean_hours
FROM timed
GROUP BY ALL
