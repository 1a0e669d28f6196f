-- uses: held_paths
WITH RECURSIVE touches AS (
    SELECT a.id AS one, b.id AS other FROM repo_links a JOIN repo_links b USING (project_id)
    UNION
    SELECT a.link_id, b.link_id FROM held_paths a JOIN held_paths b USING (path)
), reached AS (
    SELECT one, other FROM touches
    UNION
    SELECT r.one, t.other FROM reached r JOIN touches t ON t.one = r.other
), members AS (
    SELECT one AS link_id, min(other) AS group_id FROM reached GROUP BY one HAVING count(*) > 1
), sizes AS (
    SELECT group_id, count(DISTINCT link_id) AS n_links,
           count(DISTINCT l.project_id) AS n_projects, count(DISTINCT path) AS n_paths
    FROM members LEFT JOIN held_paths USING (link_id) JOIN repo_links l ON l.id = link_id
    GROUP BY group_id
)
SELECT link_id, group_id, n_links, n_projects, n_paths FROM members JOIN sizes USING (group_id)
