-- uses: link_stores
SELECT DISTINCT root_url, tag, regexp_matches(tag, '^v?[0-9]+\.[0-9]+\.[0-9]+') AS is_release
FROM repo_tags
WHERE root_url IN (SELECT root_url FROM link_stores JOIN storage_dirs ON path = root_store)
