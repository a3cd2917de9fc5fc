SELECT
    t.* REPLACE (coalesce(end_date, dsr_closure_date) AS end_date),
    end_date IS NULL AND dsr_closure_date IS NOT NULL AS closed_now
FROM fact_task t
LEFT JOIN fact_dsr r ON r.dsr_id = if(generic_type = 'DSR', generic_id, NULL)
