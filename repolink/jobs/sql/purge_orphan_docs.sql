-- uses: scan_published, doc_targets
SELECT identifier,
       CASE WHEN id IS NULL THEN 'no_project'
            WHEN list_contains(modules, 'embedded') THEN 'no_link'
            ELSE 'module_off' END AS cause,
       n_files, n_bytes
FROM scan_published LEFT JOIN tracker_projects USING (identifier)
WHERE identifier NOT IN (SELECT identifier FROM doc_targets)
