SELECT user_id, last_name || ' ' || first_name AS formal_name FROM ref_user_base
