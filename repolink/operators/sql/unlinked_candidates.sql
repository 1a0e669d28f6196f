-- uses: entitlements, held_paths
SELECT forge, name, project_id, count(DISTINCT path) AS n_paths, min(path) AS first_path
FROM entitlements
WHERE is_exact
  AND project_id NOT IN (SELECT project_id FROM repo_links)
  AND path NOT IN (SELECT path FROM held_paths)
GROUP BY ALL
