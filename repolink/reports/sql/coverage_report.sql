-- uses: broken_links, plan_doc_refresh
WITH facts AS (
    SELECT p.status::VARCHAR AS code, if(s.id IS NULL, 'none', coalesce(s.family, 'other')) AS kind,
           p.id IN (SELECT project_id FROM broken_links) AS has_broken,
           p.id IN (SELECT project_id FROM doc_targets) AS is_target, action
    FROM tracker_projects p
    LEFT JOIN plan_doc_refresh USING (identifier)
    LEFT JOIN link_stores s ON s.project_id = p.id
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.id) = 1
)
SELECT coalesce(code, 'all') AS status, coalesce(kind, 'all') AS family, count(*) AS n_projects,
       count(*) FILTER (has_broken) AS n_with_broken, count(*) FILTER (is_target) AS n_targets,
       count(*) FILTER (action = 'up_to_date') AS n_current,
       count(*) FILTER (action = 'build') AS n_due,
       n_current / nullif(n_targets, 0) AS current_share
FROM facts
GROUP BY CUBE (code, kind)
