-- uses: forge_repos
SELECT forge, path, r.name, count(DISTINCT p.id) AS n_projects, min(p.id) AS first_project_id
FROM forge_repos r
LEFT JOIN tracker_projects p ON p.name = r.name AND (forge = 'hashed' OR p.status = 1)
GROUP BY forge, path, r.name
