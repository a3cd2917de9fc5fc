SELECT
    dsr_id,
    code_name AS dsr_status,
    if(code_name IN ('Deployed - Pending MRM Review', 'Complete'), 'Y', 'N')
        AS dsr_reviewer_approval,
    if(code_name = 'Complete', 'Y', 'N') AS mrm_acknowledgement
FROM fact_dsr LEFT JOIN ref_codes ON kind = 'dsr_status' AND code_id = dsr_status_id
