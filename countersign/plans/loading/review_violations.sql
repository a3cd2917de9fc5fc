-- The verdict on the table "tried". Only the title can be made overlong by the script.
SELECT *, null_rows + long_rows + repeated_keys = 0 AS accepted
FROM (
    SELECT
        count(*) FILTER (
            dsr_id IS NULL OR model_id IS NULL OR dsr_title IS NULL OR is_active IS NULL
        ) AS null_rows,
        count(*) FILTER (length(dsr_title) > 500) AS long_rows,
        (SELECT count(*) FROM (SELECT 1 FROM tried GROUP BY dsr_id HAVING count(*) > 1))
            AS repeated_keys
    FROM tried
)
