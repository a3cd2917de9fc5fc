SELECT task_id, generic_type, ref_id AS mrf_source_id, ref_type AS mrf_source_type
FROM fact_task
LEFT JOIN inventory
    ON kind = if(generic_type IN ('RAI', 'RM'), lower(generic_type), NULL) AND item_id = generic_id
