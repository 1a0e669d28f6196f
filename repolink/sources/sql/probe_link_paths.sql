-- uses: link_stores
SELECT path, path IN (SELECT path FROM storage_dirs) AS present, count(DISTINCT id) AS n_links
FROM (SELECT id, unnest([url_store, root_store]) AS path FROM link_stores)
WHERE path IS NOT NULL
GROUP BY path
