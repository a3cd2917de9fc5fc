SELECT
    dsr_id,
    dsr_title AS title,
    impl_testing_due_date AS implementation_testing_due_date,
    audit_created_date_time AS audit_creation_date,
    updated_date_time AS audit_update_date,
    dsr_closure_date AS audit_closure_date
FROM fact_dsr
