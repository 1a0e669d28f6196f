-- uses: successful_builds
SELECT identifier, p.tag AS previous_tag, coalesce(b.tag, p.tag) AS tag,
       CASE WHEN b.tag IS NOT NULL THEN 'built' WHEN action = 'build' THEN 'failed' ELSE 'kept' END
           AS outcome
FROM plan_doc_refresh
LEFT JOIN scan_published p USING (identifier)
LEFT JOIN successful_builds b USING (identifier)
WHERE action = 'build' OR (action <> 'purge' AND p.n_files > 0)
