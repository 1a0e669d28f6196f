-- uses: resolve_repo_owners, authorized_pairs
SELECT r.forge, r.path, min(r.name) AS name,
       CASE WHEN count(o.user_id) = 0 THEN 'no_user'
            WHEN count(p.id) = 0 THEN 'no_project'
            WHEN count(m.member_id) = 0 THEN 'not_member'
            WHEN count(a.role_names) = 0 THEN 'no_role'
            ELSE 'eligible' END AS verdict
FROM forge_repos r
LEFT JOIN resolve_repo_owners o ON o.forge = r.forge AND o.path = r.path AND o.email = r.email
LEFT JOIN tracker_projects p ON p.name = r.name AND (r.forge = 'hashed' OR p.status = 1)
LEFT JOIN member_roles m ON m.user_id = o.user_id AND m.project_id = p.id
LEFT JOIN authorized_pairs a ON a.user_id = o.user_id AND a.project_id = p.id
GROUP BY r.forge, r.path
