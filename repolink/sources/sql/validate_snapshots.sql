WITH defaults AS (
    SELECT id, coalesce(len(list_distinct(
        [e.address FOR e IN emails IF e.is_default AND e.address <> ''])), 0) AS n
    FROM tracker_users WHERE type = 'User'
)
SELECT 'link_project' AS rule, id AS subject_id FROM repo_links
WHERE project_id NOT IN (SELECT id FROM tracker_projects)
UNION SELECT 'member_user', member_id FROM member_roles
WHERE user_id NOT IN (SELECT id FROM tracker_users)
UNION SELECT 'member_project', member_id FROM member_roles
WHERE project_id NOT IN (SELECT id FROM tracker_projects)
UNION SELECT 'member_role', member_id FROM member_roles
WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM tracker_roles)
UNION SELECT 'repo_owner', id FROM hashed_repos
WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM hashed_users)
UNION SELECT if(n = 0, 'no_default_address', 'several_default_addresses'), id FROM defaults
WHERE n <> 1
