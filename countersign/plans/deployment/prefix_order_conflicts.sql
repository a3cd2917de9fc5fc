WITH numbered AS (
    SELECT f.target_id, folder, prefix, try_cast(prefix AS BIGINT) AS number
    FROM release_files f JOIN $validate_manifest USING (file_id)
    WHERE regexp_full_match(prefix, '[0-9]{1,18}')
), judged AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY target_id, folder, number) > 1 AS is_shared,
        EXISTS (
            FROM numbered other
            WHERE other.target_id = f.target_id
                AND other.folder = f.folder
                AND other.number < f.number
                AND other.prefix > f.prefix
        ) AS is_early
    FROM numbered f
)
SELECT
    target_id,
    folder,
    count(*) AS file_count,
    count(DISTINCT number) FILTER (is_shared) AS shared_numbers,
    max(number) - min(number) + 1 - count(DISTINCT number) AS missing_numbers,
    count(*) FILTER (is_early) AS early_files
FROM judged
GROUP BY target_id, folder
