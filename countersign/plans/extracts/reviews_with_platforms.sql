SELECT dsr_id, dsr_title, id AS platform_link_id, production_platform
FROM fact_dsr
LEFT JOIN rel_dsr_platform USING (dsr_id)
LEFT JOIN $platform_names USING (fact_sys_id)
