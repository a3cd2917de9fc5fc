WITH covering AS (
    SELECT c.model_id, r.model_id AS own_model_id, dsr_id, audit_created_date_time, s.dsr_status
    FROM $review_coverage c
    JOIN fact_dsr r USING (dsr_id)
    JOIN $review_approvals s USING (dsr_id)
    WHERE is_active = '1'
)
SELECT
    item_id AS model_id,
    item_name AS model_name,
    count(dsr_id) AS reviews,
    count(*) FILTER (own_model_id = item_id) AS own_reviews,
    count(*) FILTER (dsr_status = 'Complete') AS complete_reviews,
    first(dsr_id ORDER BY audit_created_date_time DESC NULLS LAST, dsr_id DESC) AS latest_dsr_id,
    first(dsr_status ORDER BY audit_created_date_time DESC NULLS LAST, dsr_id DESC) AS latest_status
FROM inventory LEFT JOIN covering ON covering.model_id = item_id
WHERE kind = 'model'
GROUP BY item_id, item_name
