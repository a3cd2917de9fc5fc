WITH stages AS (
    SELECT
        date_trunc('month', audit_created_date_time)::DATE AS created_month,
        unnest(['prepare', 'deploy', 'approve', 'close', 'whole']) AS stage,
        unnest([
            dsr_submission_date - audit_created_date_time,
            actual_deployment_date - dsr_submission_date,
            dsr_reviewer_approval_date - actual_deployment_date,
            dsr_closure_date - dsr_reviewer_approval_date,
            dsr_closure_date - audit_created_date_time
        ]) AS span
    FROM fact_dsr
    WHERE is_active = '1' AND audit_created_date_time IS NOT NULL
), sorted AS (
    SELECT created_month, stage, count(*) AS n, list_sort(list(floor(epoch(span))::BIGINT)) AS spans
    FROM stages
    WHERE epoch(span) >= 0
    GROUP BY ALL
)
SELECT
    created_month,
    stage,
    n AS reviews,
    spans[(n + 1) // 2] AS median_seconds,
    spans[(9 * n + 9) // 10] AS p90_seconds,
    spans[n] AS max_seconds
FROM sorted
