WITH reviews AS (
    SELECT audit_created_date_time::DATE AS created_on, dsr_closure_date::DATE AS closed_on
    FROM fact_dsr
    WHERE is_active = '1' AND coalesce(dsr_closure_date, 'infinity') >= audit_created_date_time
), calendar AS (
    SELECT day::DATE AS report_day
    FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days (day)
)
SELECT
    report_day,
    (SELECT count(*) FROM reviews WHERE created_on = report_day) AS opened,
    (SELECT count(*) FROM reviews WHERE closed_on = report_day) AS closed,
    (
        SELECT count(*)
        FROM reviews
        WHERE created_on <= report_day AND coalesce(closed_on, 'infinity') > report_day
    ) AS backlog
FROM calendar
