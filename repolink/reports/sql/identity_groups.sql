WITH RECURSIVE addresses AS (
    SELECT DISTINCT id, nullif(lower(trim(entry.address, ' ')), '') AS address
    FROM (SELECT id, unnest(emails) AS entry FROM tracker_users)
), reached AS (
    SELECT id AS one, id AS other FROM tracker_users
    UNION
    SELECT one, b.id FROM reached JOIN addresses a ON a.id = other JOIN addresses b USING (address)
)
SELECT one AS user_id, min(other) AS group_id, count(DISTINCT other) AS n_users,
       count(DISTINCT r.id) AS n_repos
FROM reached
LEFT JOIN addresses a ON a.id = other
LEFT JOIN hashed_users u ON lower(trim(u.email, ' ')) = a.address
LEFT JOIN hashed_repos r ON r.user_id = u.id
GROUP BY one
