WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_dsr)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(name) AS row_count,
    count(name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE fact_dsr) LEFT JOIN cells ON name = column_name
GROUP BY column_name
