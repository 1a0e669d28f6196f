-- uses: doc_targets, link_stores, latest_release, scan_published
WITH judged AS (
    SELECT identifier, r.tag,
           CASE WHEN t.project_id IS NULL THEN 'purge'
                WHEN s.family = 'Git' AND d.path IS NULL THEN 'unreachable'
                WHEN d.path IS NULL OR r.tag IS NULL THEN 'no_tags'
                WHEN r.tag = p.tag THEN 'up_to_date'
                ELSE 'build' END AS action
    FROM doc_targets t
    FULL JOIN scan_published p USING (identifier)
    LEFT JOIN link_stores s ON s.id = t.link_id
    LEFT JOIN (SELECT DISTINCT path FROM storage_dirs) d ON d.path = s.root_store
    LEFT JOIN latest_release r ON r.root_url = t.root_url
)
SELECT identifier, action, if(action IN ('build', 'up_to_date'), tag, NULL) AS tag FROM judged
