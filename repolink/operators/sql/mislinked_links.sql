-- uses: held_paths, forge_repos, owner_addresses
SELECT h.link_id, r.forge, r.path, min(r.name) AS repo_name, h.project_id, p.name AS project_name
FROM held_paths h
JOIN forge_repos r ON r.path = h.path
JOIN tracker_projects p ON p.id = h.project_id AND p.name <> r.name
WHERE r.forge = 'hashed'
   OR (r.email IN (SELECT email FROM owner_addresses WHERE status = 1)
       AND r.name IN (SELECT name FROM tracker_projects WHERE status = 1))
GROUP BY ALL
