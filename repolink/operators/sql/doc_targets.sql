SELECT p.id AS project_id, p.identifier, p.name, l.id AS link_id, l.type, l.root_url,
       count(*) OVER (PARTITION BY p.id) AS n_links
FROM tracker_projects p JOIN repo_links l ON l.project_id = p.id
WHERE list_contains(p.modules, 'embedded')
QUALIFY l.id = min(l.id) OVER (PARTITION BY p.id)
