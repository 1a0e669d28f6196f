-- The default addresses of the tracker's human users.
SELECT DISTINCT id AS user_id, status, entry.address AS email
FROM (SELECT id, status, unnest(emails) AS entry FROM tracker_users WHERE type = 'User')
WHERE entry.is_default AND entry.address <> ''
