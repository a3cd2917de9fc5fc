SELECT *, row_number() OVER (ORDER BY dsr_id, model_id NULLS FIRST) AS row_no FROM $review_coverage
