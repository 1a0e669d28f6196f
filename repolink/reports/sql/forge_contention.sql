-- uses: entitlements, held_paths
WITH claims AS (
    SELECT forge, project_id, name, count(DISTINCT path) AS n, min(path) AS first_path,
           count(link_id) > 0 AS holds
    FROM entitlements LEFT JOIN held_paths USING (project_id, path)
    WHERE is_exact
    GROUP BY forge, project_id, name
)
SELECT project_id, h.name, h.n AS n_hashed, n.n AS n_named,
       h.first_path AS hashed_first, n.first_path AS named_first,
       CASE WHEN h.holds AND n.holds THEN 'both'
            WHEN h.holds THEN 'hashed'
            WHEN n.holds THEN 'named'
            WHEN project_id IN (SELECT project_id FROM repo_links) THEN 'other'
            ELSE 'none' END AS held_by
FROM claims h JOIN claims n USING (project_id)
WHERE h.forge = 'hashed' AND n.forge = 'named'
