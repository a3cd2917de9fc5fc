SELECT item_id AS fact_impl_sys_id, sys_id, ait, item_name AS non_ait_platform, 'Y' AS pre_dsr
FROM inventory
WHERE kind = 'implementation'
