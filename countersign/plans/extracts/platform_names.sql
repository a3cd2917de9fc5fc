SELECT item_id AS fact_sys_id, if(ait = 'N', item_name, code_name) AS production_platform
FROM inventory i LEFT JOIN ref_codes c ON c.kind = 'system' AND code_id = sys_id
WHERE i.kind = 'implementation'
