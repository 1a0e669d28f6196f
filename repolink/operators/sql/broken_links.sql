-- uses: link_stores
SELECT id AS link_id, project_id, family, url, root_url
FROM link_stores
WHERE family IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM storage_dirs WHERE path = url_store)
  AND NOT EXISTS (SELECT 1 FROM storage_dirs WHERE path = root_store)
