SELECT
    CASE grouping(production_platform, s.dsr_status)
        WHEN 0 THEN 'detail' WHEN 1 THEN 'platform' ELSE 'total'
    END AS grain,
    production_platform,
    s.dsr_status,
    count(DISTINCT dsr_id) AS reviews,
    count(DISTINCT model_id) AS models
FROM fact_dsr
JOIN $reviews_with_platforms USING (dsr_id)
JOIN $review_approvals s USING (dsr_id)
WHERE is_active = '1'
GROUP BY ROLLUP (production_platform, s.dsr_status)
