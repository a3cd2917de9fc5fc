WITH requests AS (
    SELECT
        target_id,
        generate_subscripts(past_requests, 1) AS place,
        unnest(past_requests, recursive := true)
    FROM deploy_targets
), paired AS (
    SELECT
        target_id,
        (row_number() OVER history)::INT AS request_no,
        requested_at,
        version_no,
        lag(version_no, 1, '0') OVER history AS previous_version,
        row_number() OVER (PARTITION BY target_id, lower(version_no) ORDER BY place) AS occurrence
    FROM requests
    WHERE version_no IS NOT NULL
    WINDOW history AS (PARTITION BY target_id ORDER BY place)
)
SELECT
    * EXCLUDE (occurrence),
    lower(version_no) <> lower(previous_version) AS changed,
    changed AND occurrence > 1 AS resumed
FROM paired
