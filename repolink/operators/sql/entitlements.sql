-- Each way in which a repository qualifies for a project if case is ignored.
-- uses: forge_repos, owner_addresses, allow_list
SELECT DISTINCT r.forge, r.name, p.id AS project_id, r.path, r.type, o.name AS role_name,
       r.name = p.name AND r.email = a.email AS is_exact
FROM forge_repos r
JOIN owner_addresses a ON lower(a.email) = lower(r.email)
JOIN member_roles m ON m.user_id = a.user_id
JOIN tracker_projects p ON p.id = m.project_id AND lower(p.name) = lower(r.name)
JOIN tracker_roles o ON o.id = m.role_id
WHERE o.name IN (SELECT role_name FROM allow_list)
  AND (r.forge = 'hashed' OR (a.status = 1 AND p.status = 1))
