-- uses: entitlements, held_paths
WITH blockers AS (
    SELECT *,
           (SELECT min(link_id) FROM held_paths h
            WHERE h.path = c.path AND h.project_id = c.project_id) AS of_both,
           (SELECT min(link_id) FROM held_paths h WHERE h.path = c.path) AS of_path,
           (SELECT min(id) FROM repo_links l WHERE l.project_id = c.project_id) AS of_project
    FROM (SELECT DISTINCT forge, project_id, path FROM entitlements WHERE is_exact) c
)
SELECT forge, project_id, path,
       CASE WHEN of_both IS NOT NULL THEN 'linked'
            WHEN of_path IS NOT NULL THEN 'path_taken'
            WHEN of_project IS NOT NULL THEN 'project_taken'
            ELSE 'free' END AS state,
       coalesce(of_both, of_path, of_project) AS link_id
FROM blockers
