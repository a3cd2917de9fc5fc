SELECT * FROM rel_dsr_association WHERE is_active = '1'
