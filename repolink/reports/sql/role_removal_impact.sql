-- uses: entitlements
WITH totals AS (
    SELECT c.forge, c.role_name,
           count(DISTINCT (project_id, path)) FILTER (is_exact) AS n_all,
           count(DISTINCT (project_id, path)) FILTER (e.role_name = c.role_name) AS n_with,
           count(DISTINCT (project_id, path)) FILTER (e.role_name <> c.role_name) AS n_without,
           count(DISTINCT project_id) AS projects_all,
           count(DISTINCT project_id) FILTER (e.role_name <> c.role_name) AS projects_without
    FROM (SELECT unnest(['hashed', 'named']) AS forge, role_name FROM allow_list) c
    LEFT JOIN entitlements e ON e.forge = c.forge AND is_exact
    GROUP BY c.forge, c.role_name
)
SELECT forge, role_name, n_with AS n_supported, n_all - n_without AS n_lost,
       projects_all - projects_without AS n_projects_lost
FROM totals
