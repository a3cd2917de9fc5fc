WITH named AS (
    SELECT
        upper(trim(release_identifier, ' ')) AS release_name,
        s.dsr_status,
        actual_deployment_date,
        actual_deployment_date::DATE - target_deployment_date::DATE AS slip
    FROM fact_dsr JOIN $review_approvals s USING (dsr_id)
    WHERE is_active = '1'
)
SELECT
    release_name,
    count(*) AS reviews,
    count(*) FILTER (dsr_status = 'Complete') AS complete_reviews,
    count(actual_deployment_date) AS deployed_reviews,
    count(*) FILTER (slip > 0) AS late_reviews,
    max(slip)::INT AS max_slip_days
FROM named
WHERE release_name <> ''
GROUP BY release_name
