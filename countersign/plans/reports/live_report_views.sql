WITH merged AS (
    FROM $merged_reviews
), retired AS (
    FROM $update_where
), closed AS (
    SELECT t.* REPLACE (coalesce(end_date, dsr_closure_date) AS end_date)
    FROM fact_task t LEFT JOIN fact_dsr ON generic_type = 'DSR' AND dsr_id = generic_id
), changed AS (
    WITH
        fact_dsr AS (FROM merged),
        rel_dsr_association AS (FROM retired),
        fact_task AS (FROM closed)
    FROM $reviews_in_reports
)
SELECT 'before' AS phase, * FROM $reviews_in_reports
UNION ALL
SELECT 'after', * FROM changed
