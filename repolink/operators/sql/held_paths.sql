-- Each distinct, non-empty path of each link.
SELECT id AS link_id, project_id, url AS path FROM repo_links WHERE url <> ''
UNION
SELECT id, project_id, root_url FROM repo_links WHERE root_url <> ''
