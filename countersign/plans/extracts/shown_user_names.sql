SELECT user_id, coalesce(display_name, last_name || ' ' || first_name) AS name FROM ref_user_base
