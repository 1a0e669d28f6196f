-- uses: build_orders, extract_manifests, select_source_files
WITH lists AS (
    SELECT identifier, root_url, tag,
           unnest(['output', 'option', 'basedir', 'package', 'source']) AS kind,
           unnest([[stem || '-' || tag], ['--no-protected'], regexp_extract_all(basedirs, '[^,]+'),
                   regexp_extract_all(package_flags, '[^ ]+'), sources]) AS items
    FROM build_orders
    JOIN extract_manifests USING (root_url, tag)
    LEFT JOIN (SELECT root_url, tag, list(path ORDER BY path) AS sources
               FROM select_source_files GROUP BY ALL) USING (root_url, tag)
    WHERE generator = 'valadoc')
SELECT identifier, root_url, tag, kind,
       generate_subscripts(items, 1) AS position, unnest(items) AS value
FROM lists
