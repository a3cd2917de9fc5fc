WITH active AS (FROM fact_dsr WHERE is_active = '1')
SELECT dsr_id, 'submitter_reviews' AS conflict_type, dsr_submitter_id AS user_id
FROM active
WHERE dsr_submitter_id = dsr_reviewer_id
UNION
SELECT dsr_id, 'submitter_acknowledges', dsr_submitter_id
FROM active
WHERE dsr_submitter_id = dsr_acknowledge_by
UNION
SELECT dsr_id, 'reviewer_acknowledges', dsr_reviewer_id
FROM active
WHERE dsr_reviewer_id = dsr_acknowledge_by
UNION
SELECT dsr_id, 'reviewer_develops', dsr_reviewer_id
FROM active
JOIN fact_task ON generic_type = 'DSR' AND generic_id = dsr_id
JOIN rel_task_user USING (task_id)
WHERE role_type_code = 'DEV' AND user_id = dsr_reviewer_id
