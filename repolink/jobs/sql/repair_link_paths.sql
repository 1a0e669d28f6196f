-- uses: link_stores
WITH probed AS (
    SELECT *, EXISTS (FROM storage_dirs WHERE path = url_store) AS has_url,
           EXISTS (FROM storage_dirs WHERE path = root_store) AS has_root
    FROM link_stores
)
SELECT id, project_id, if(has_root > has_url, root_url, url) AS url,
       if(has_url > has_root, probed.url, root_url) AS root_url, type, path_encoding, is_default,
       CASE WHEN has_root > has_url THEN 'url' WHEN has_url > has_root THEN 'root_url' END
           AS repaired,
       CASE repaired WHEN 'url' THEN probed.url WHEN 'root_url' THEN probed.root_url END AS old_path
FROM probed
