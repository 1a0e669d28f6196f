-- uses: allow_list
SELECT user_id, project_id, string_agg(DISTINCT r.name, ',' ORDER BY r.name) AS role_names
FROM member_roles JOIN tracker_roles r ON r.id = role_id
WHERE r.name IN (SELECT role_name FROM allow_list)
GROUP BY user_id, project_id
