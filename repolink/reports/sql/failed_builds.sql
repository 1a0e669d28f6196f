-- uses: successful_builds
SELECT identifier, o.root_url, o.tag, p.tag AS marker,
       CASE WHEN count(path) = 0 THEN 'no_tree'
            WHEN count(*) FILTER (origin = 'tool') = 0 THEN 'no_tool_output'
            WHEN count(*) FILTER (origin = 'tool' AND path = 'html/index.html') = 0
                THEN 'no_front_page'
            ELSE 'unreadable_front_page' END AS cause
FROM build_orders o
LEFT JOIN scan_published p USING (identifier)
LEFT JOIN repo_files f ON f.root_url = o.root_url AND f.tag = o.tag
WHERE identifier NOT IN (SELECT identifier FROM successful_builds)
GROUP BY identifier, o.root_url, o.tag, p.tag
