-- uses: doc_targets, rank_versions, scan_published
SELECT identifier, p.tag AS marker, latest.tag AS latest_tag,
       CASE WHEN p.tag IS NULL THEN 'unpublished'
            WHEN p.tag = latest.tag THEN 'current'
            WHEN marked.tag IS NOT NULL THEN 'behind'
            ELSE 'unknown' END AS state,
       marked.version_rank - 1 AS releases_behind
FROM doc_targets t
JOIN rank_versions latest ON latest.root_url = t.root_url AND latest.version_rank = 1
LEFT JOIN scan_published p USING (identifier)
LEFT JOIN rank_versions marked ON marked.root_url = t.root_url AND marked.tag = p.tag
