-- How each review appears in the two reports.
SELECT
    dsr_id::BIGINT AS dsr_id,
    count(view_id) AS report_rows,
    min(title) AS title,
    min(dsr_status) AS dsr_status,
    min(view_id) AS first_view_id,
    count(task_id) AS assignments,
    count(task_id) FILTER (end_date IS NULL) AS open_assignments
FROM (
    SELECT dsr_id, view_id, title, dsr_status FROM $signoff_report
    UNION ALL BY NAME
    SELECT generic_id AS dsr_id, task_id, end_date
    FROM $task_report
    WHERE generic_type = 'DSR' AND generic_id IS NOT NULL
)
GROUP BY 1
