WITH aged AS (
    SELECT
        *,
        if(end_date IS NULL AND due_date < '2025-01-01', DATE '2025-01-01' - due_date::DATE, NULL)
            AS age
    FROM $held_tasks
)
SELECT
    user_id,
    count(*) AS tasks,
    count(*) FILTER (end_date IS NULL) AS open_tasks,
    count(*) FILTER (age <= 30) AS overdue_to_30,
    count(*) FILTER (age BETWEEN 31 AND 90) AS overdue_to_90,
    count(*) FILTER (age > 90) AS overdue_over_90,
    min(due_date) FILTER (end_date IS NULL) AS oldest_due_date
FROM aged
GROUP BY user_id
