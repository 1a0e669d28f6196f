-- Each step accepts the candidates that come before all their remaining rivals.
-- uses: owner_addresses, allow_list, held_paths
WITH RECURSIVE remaining AS (
    SELECT repo_id, project_id, path,
           row_number() OVER (ORDER BY repo_id, project_id) AS turn, false AS accepted
    FROM (SELECT DISTINCT r.id AS repo_id, m.project_id, '/g/' || hashed_path || '.git' AS path
          FROM hashed_repos r
          JOIN hashed_users u ON u.id = r.user_id
          JOIN owner_addresses a ON a.email = u.email
          JOIN member_roles m ON m.user_id = a.user_id
          JOIN tracker_projects p ON p.id = m.project_id AND p.name = r.name
          JOIN tracker_roles o ON o.id = m.role_id
          WHERE o.name IN (SELECT role_name FROM allow_list))
    WHERE path NOT IN (SELECT path FROM held_paths)
      AND project_id NOT IN (SELECT project_id FROM repo_links)
    UNION ALL
    SELECT * FROM (
        SELECT repo_id, project_id, path, turn,
               turn = least(min(turn) OVER (PARTITION BY project_id),
                            min(turn) OVER (PARTITION BY path)) AS wins
        FROM remaining WHERE NOT accepted
    )
    QUALIFY wins OR NOT (bool_or(wins) OVER (PARTITION BY project_id)
                         OR bool_or(wins) OVER (PARTITION BY path))
)
SELECT repo_id, project_id, path FROM remaining WHERE accepted
