-- uses: build_orders
WITH earlier AS (
    SELECT identifier, path, content
    FROM build_orders o JOIN scan_published p USING (identifier)
    JOIN repo_files f ON f.root_url = o.root_url AND f.tag = p.tag AND origin = 'checkout'
), later AS (
    SELECT identifier, path, content
    FROM build_orders JOIN repo_files USING (root_url, tag) WHERE origin = 'checkout'
)
SELECT identifier, path,
       CASE WHEN e.path IS NULL THEN 'added' WHEN l.path IS NULL THEN 'removed' ELSE 'modified' END
           AS change,
       octet_length(e.content) AS old_bytes, octet_length(l.content) AS new_bytes
FROM earlier e FULL JOIN later l USING (identifier, path)
WHERE (e.path IS NULL OR l.path IS NULL OR e.content IS DISTINCT FROM l.content)
  AND identifier IN (SELECT identifier FROM earlier INTERSECT SELECT identifier FROM later)
