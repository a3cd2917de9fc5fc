SELECT user_id, string_agg(DISTINCT name, ' | ' ORDER BY name) AS assigned_user
FROM $shown_user_names
GROUP BY user_id
