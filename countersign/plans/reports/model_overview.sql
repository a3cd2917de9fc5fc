WITH from_reviews AS (
    SELECT
        model_id,
        count(DISTINCT dsr_id) AS reviews,
        count(DISTINCT dsr_id) FILTER (mrm_acknowledgement = 'Y') AS acknowledged_reviews,
        count(DISTINCT production_platform) AS platforms
    FROM $signoff_report
    GROUP BY model_id
), from_tasks AS (
    SELECT
        model_id,
        count(DISTINCT task_id) AS tasks,
        count(DISTINCT task_id) FILTER (end_date IS NULL) AS open_tasks,
        count(DISTINCT user_id) AS assignees
    FROM $task_report
    GROUP BY model_id
)
SELECT
    model_id,
    coalesce(reviews, 0) AS reviews,
    coalesce(acknowledged_reviews, 0) AS acknowledged_reviews,
    coalesce(platforms, 0) AS platforms,
    coalesce(tasks, 0) AS tasks,
    coalesce(open_tasks, 0) AS open_tasks,
    coalesce(assignees, 0) AS assignees
FROM from_reviews FULL JOIN from_tasks USING (model_id)
WHERE model_id IS NOT NULL
