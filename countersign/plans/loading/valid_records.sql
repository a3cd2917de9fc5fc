-- The distinct delivered records that the review table can take, in its types.
SELECT * EXCLUDE (violations)
FROM $conform_types ANTI JOIN $check_not_null USING (record_id)
WHERE violations = ''
