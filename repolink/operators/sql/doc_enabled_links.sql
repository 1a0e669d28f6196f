SELECT l.id AS link_id, identifier, type, root_url, is_default,
       l.id = min(l.id) OVER (PARTITION BY project_id) AS is_source
FROM repo_links l JOIN tracker_projects p ON p.id = l.project_id
WHERE list_contains(modules, 'embedded')
