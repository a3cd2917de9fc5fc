WITH merged AS (
    FROM $merged_reviews
), old_rows AS (
    SELECT * EXCLUDE (view_id) FROM $signoff_report
), new_rows AS (
    WITH fact_dsr AS (FROM merged)
    SELECT * EXCLUDE (view_id) FROM $signoff_report
), tagged AS (
    SELECT dsr_id, 'before' AS tag FROM old_rows
    UNION ALL SELECT dsr_id, 'after' FROM new_rows
    UNION ALL SELECT dsr_id, 'removed' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT dsr_id, 'added' FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
SELECT
    dsr_id::BIGINT AS dsr_id,
    count(*) FILTER (tag = 'before') AS rows_before,
    count(*) FILTER (tag = 'after') AS rows_after,
    count(*) FILTER (tag = 'removed') AS rows_removed,
    count(*) FILTER (tag = 'added') AS rows_added
FROM tagged
GROUP BY 1
HAVING rows_removed + rows_added > 0
