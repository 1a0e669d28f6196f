-- Each step accepts the candidates that come before all their remaining rivals.
-- uses: entitlements
WITH RECURSIVE remaining AS (
    SELECT *, row_number() OVER (ORDER BY project_id, path, type) AS turn, false AS accepted
    FROM (SELECT DISTINCT name, project_id, path, type FROM entitlements WHERE is_exact)
    UNION ALL
    SELECT * FROM (
        SELECT name, project_id, path, type, turn,
               turn = least(min(turn) OVER (PARTITION BY project_id),
                            min(turn) OVER (PARTITION BY path)) AS wins
        FROM remaining WHERE NOT accepted
    )
    QUALIFY wins OR NOT (bool_or(wins) OVER (PARTITION BY project_id)
                         OR bool_or(wins) OVER (PARTITION BY path))
)
SELECT name, project_id, path, type FROM remaining WHERE accepted
