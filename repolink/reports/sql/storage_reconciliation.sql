-- uses: forge_repos, held_paths
WITH mentions AS (
    SELECT rtrim(path, '/') AS path, 'link' AS source, link_id, project_id FROM held_paths
    UNION ALL SELECT rtrim(path, '/'), 'forge', NULL, NULL FROM forge_repos
    UNION ALL SELECT path, 'disk', NULL, NULL FROM storage_dirs WHERE suffix(path, '.git')
    UNION ALL SELECT rtrim(path[:-5], '/'), 'disk', NULL, NULL FROM storage_dirs
    WHERE suffix(path, '/.hg')
)
SELECT path, bool_or(source = 'forge') AS in_forge,
       bool_or(source = 'disk') OR path IN (SELECT path FROM storage_dirs) AS on_disk,
       count(DISTINCT link_id) AS n_links, count(DISTINCT project_id) AS n_projects
FROM mentions
WHERE path <> ''
GROUP BY path
