-- uses: plan_doc_refresh
SELECT identifier, t.root_url, p.tag,
       if(f.path IS NULL, 'doxygen', 'valadoc') AS generator,
       if(suffix(type, 'Git'), identifier,
          string_split(regexp_replace(t.root_url, '/$', ''), '/')[-1]) AS stem,
       name || '-' || p.tag AS title,
       stem || '-' || p.tag || '.pdf' AS pdf,
       '<hr /><a href="' || pdf || '">' || pdf || '</a>' AS footer
FROM plan_doc_refresh p
JOIN doc_targets t USING (identifier)
LEFT JOIN repo_files f
    ON f.root_url = t.root_url AND f.tag = p.tag
    AND f.origin = 'checkout' AND f.path = 'valadoc_env'
WHERE action = 'build'
