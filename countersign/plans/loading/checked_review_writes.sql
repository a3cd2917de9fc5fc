WITH after_0 AS (
    FROM fact_dsr
    WHERE coalesce(greatest(
        length(dsr_title) / 500,
        greatest(length(deployment_prior_to_approval), length(mrm_acceptance_of_rationale)),
        length(is_active),
        greatest(length(release_identifier), length(source_type), length(dsr_status)) / 50,
        greatest(length(rationale), length(acknowledgement_approve_comments)) / 1000,
        greatest(length(dsr_approve_comments), length(dsr_reject_comments)) / 1000
    ), 0) <= 1
), try_1 AS (
    FROM after_0 UNION ALL BY NAME SELECT * EXCLUDE (record_id) FROM $valid_records
), verdict_1 AS (
    WITH tried AS (FROM try_1) SELECT 1 AS statement_no, * FROM $review_violations
), after_1 AS (
    FROM try_1 SEMI JOIN verdict_1 ON accepted
    UNION ALL BY NAME FROM after_0 ANTI JOIN verdict_1 ON accepted
), try_2 AS (
    WITH fact_dsr AS (FROM after_1) FROM $merged_reviews
), verdict_2 AS (
    WITH tried AS (FROM try_2) SELECT 2 AS statement_no, * FROM $review_violations
), after_2 AS (
    FROM try_2 SEMI JOIN verdict_2 ON accepted
    UNION ALL BY NAME FROM after_1 ANTI JOIN verdict_2 ON accepted
), try_3 AS (
    SELECT * REPLACE (concat_ws(' ', dsr_title, release_identifier) AS dsr_title) FROM after_2
), verdict_3 AS (
    WITH tried AS (FROM try_3) SELECT 3 AS statement_no, * FROM $review_violations
), after_3 AS (
    FROM try_3 SEMI JOIN verdict_3 ON accepted
    UNION ALL BY NAME FROM after_2 ANTI JOIN verdict_3 ON accepted
), try_4 AS (
    SELECT * REPLACE (release_identifier AS dsr_title) FROM after_3
), verdict_4 AS (
    WITH tried AS (FROM try_4) SELECT 4 AS statement_no, * FROM $review_violations
), after_4 AS (
    FROM try_4 SEMI JOIN verdict_4 ON accepted
    UNION ALL BY NAME FROM after_3 ANTI JOIN verdict_4 ON accepted
), try_5 AS (
    SELECT * REPLACE (model_id AS dsr_id) FROM after_4
), verdict_5 AS (
    WITH tried AS (FROM try_5) SELECT 5 AS statement_no, * FROM $review_violations
), after_5 AS (
    FROM try_5 SEMI JOIN verdict_5 ON accepted
    UNION ALL BY NAME FROM after_4 ANTI JOIN verdict_5 ON accepted
), try_6 AS (
    SELECT * REPLACE (if(dsr_closure_date IS NULL, is_active, '0') AS is_active) FROM after_5
), verdict_6 AS (
    WITH tried AS (FROM try_6) SELECT 6 AS statement_no, * FROM $review_violations
), after_6 AS (
    FROM try_6 SEMI JOIN verdict_6 ON accepted
    UNION ALL BY NAME FROM after_5 ANTI JOIN verdict_6 ON accepted
), states AS (
    SELECT v.*, dsr_title, is_active FROM verdict_1 v LEFT JOIN after_1 ON true
    UNION ALL SELECT v.*, dsr_title, is_active FROM verdict_2 v LEFT JOIN after_2 ON true
    UNION ALL SELECT v.*, dsr_title, is_active FROM verdict_3 v LEFT JOIN after_3 ON true
    UNION ALL SELECT v.*, dsr_title, is_active FROM verdict_4 v LEFT JOIN after_4 ON true
    UNION ALL SELECT v.*, dsr_title, is_active FROM verdict_5 v LEFT JOIN after_5 ON true
    UNION ALL SELECT v.*, dsr_title, is_active FROM verdict_6 v LEFT JOIN after_6 ON true
)
SELECT
    * EXCLUDE (dsr_title, is_active),
    count(dsr_title) AS stored_rows,
    count(*) FILTER (is_active = '1') AS active_rows,
    coalesce(sum(length(dsr_title)), 0)::BIGINT AS title_length
FROM states
GROUP BY ALL
