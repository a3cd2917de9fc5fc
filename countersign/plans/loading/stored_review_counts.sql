-- The overview of the review store after its two loads, but for where each review is stored.
WITH offered AS (
    SELECT
        'review' AS kind,
        dsr_id,
        dsr_title,
        audit_created_date_time AS dated,
        greatest(
            length(dsr_title) - 500,
            greatest(length(release_identifier), length(source_type), length(dsr_status)) - 50,
            greatest(
                length(rationale), length(dsr_approve_comments), length(dsr_reject_comments),
                length(acknowledgement_approve_comments)
            ) - 1000,
            greatest(
                length(deployment_prior_to_approval), length(mrm_acceptance_of_rationale),
                length(is_active)
            ) - 1
        ) <= 0 AS fits
    FROM fact_dsr
    UNION ALL
    SELECT
        'association', dsr_id, NULL, association_date,
        greatest(length(entity_type) - 49, length(entity_in_progress), length(is_active)) <= 1
    FROM rel_dsr_association
    UNION ALL
    SELECT
        'platform', dsr_id, NULL, association_date,
        greatest(length(platform) - 99, length(ait), length(is_active)) <= 1
    FROM rel_dsr_platform
    UNION ALL
    SELECT 'child', dsr_id, NULL, association_date, length(is_active) <= 1
    FROM rel_dsr_ims_association
)
SELECT
    dsr_id::DECIMAL(24, 0) AS dsr_id,
    max(dsr_title) FILTER (fits) AS dsr_title,
    count(*) FILTER (fits AND kind = 'association') AS associations,
    count(*) FILTER (fits AND kind = 'platform') AS platforms,
    count(*) FILTER (fits AND kind = 'child') AS child_links,
    count(*) FILTER (NOT fits) + count(*) FILTER (dated >= '2023-12-01' AND dated < '2024-01-01')
        AS refused_rows
FROM offered
GROUP BY 1
