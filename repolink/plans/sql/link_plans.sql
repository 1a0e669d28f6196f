-- Both syncs' plans. Each step accepts the candidates that come before all remaining rivals.
-- uses: broken_links, mislinked_links, entitlements
WITH RECURSIVE deletes AS (
    SELECT forge, link_id, min(reason) AS reason
    FROM (SELECT if(family = 'Git', 'hashed', 'named') AS forge, link_id, 'broken' AS reason
          FROM broken_links
          UNION ALL
          SELECT forge, link_id, 'mislinked' FROM mislinked_links)
    GROUP BY forge, link_id
), kept AS (
    SELECT * FROM (SELECT unnest(['hashed', 'named']) AS forge, id AS link_id, * FROM repo_links)
    ANTI JOIN deletes USING (forge, link_id)
), free AS (
    SELECT DISTINCT forge, project_id, path, type FROM entitlements e
    WHERE is_exact
      AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.forge = e.forge AND k.project_id = e.project_id)
      AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.forge = e.forge AND k.url = e.path)
      AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.forge = e.forge AND k.root_url = e.path)
), remaining AS (
    SELECT *, row_number() OVER (ORDER BY project_id, path, type) AS turn, false AS accepted
    FROM free
    UNION ALL
    SELECT * FROM (
        SELECT forge, project_id, path, type, turn,
               turn = least(min(turn) OVER (PARTITION BY forge, project_id),
                            min(turn) OVER (PARTITION BY forge, path)) AS wins
        FROM remaining WHERE NOT accepted
    )
    QUALIFY wins OR NOT (bool_or(wins) OVER (PARTITION BY forge, project_id)
                         OR bool_or(wins) OVER (PARTITION BY forge, path))
)
SELECT forge, 'delete' AS action, reason, link_id, project_id, url AS path, type
FROM deletes JOIN repo_links ON id = link_id
UNION ALL
SELECT forge, 'insert', 'new', NULL, project_id, path, type FROM remaining WHERE accepted
