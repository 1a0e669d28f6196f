-- The repositories of both forges, with their owners' addresses.
-- uses: parse_named_export
SELECT 'hashed' AS forge, r.name, '/g/' || r.hashed_path || '.git' AS path,
       'Repository::Git' AS type, u.email
FROM hashed_repos r LEFT JOIN hashed_users u ON u.id = r.user_id
UNION
SELECT 'named', name, path, type, email FROM parse_named_export WHERE accepted
