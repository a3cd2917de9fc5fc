SELECT * REPLACE (
    if(entity_in_progress = 'N' AND association_date < '2023-01-01', '0', is_active) AS is_active
)
FROM rel_dsr_association
