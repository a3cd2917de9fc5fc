SELECT fact_sys_id, production_platform
FROM inventory JOIN $platform_names ON fact_sys_id = item_id
WHERE kind = 'implementation'
    AND pre_dsr IS DISTINCT FROM 'Y'
    AND NOT EXISTS (
        FROM rel_dsr_platform p JOIN fact_dsr r USING (dsr_id)
        WHERE p.fact_sys_id = item_id AND p.is_active = '1' AND r.is_active = '1'
    )
