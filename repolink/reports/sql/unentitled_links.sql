-- uses: held_paths, entitlements
SELECT DISTINCT h.link_id, r.forge, r.path, h.project_id, p.identifier
FROM held_paths h
JOIN forge_repos r ON r.path = h.path
JOIN tracker_projects p ON p.id = h.project_id AND p.name = r.name
WHERE NOT EXISTS (SELECT 1 FROM entitlements e
                  WHERE is_exact AND e.forge = r.forge AND e.path = r.path AND e.project_id = p.id)
