SELECT DISTINCT * FROM ref_user_base
