-- Each visible checkout file with its bytes as numbers, and its encoding.
SELECT root_url, tag, path, content,
       [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(content), '..')] AS bytes,
       CASE WHEN content IS NULL OR list_contains(bytes, 0) THEN 'unknown'
            WHEN try(decode(content)) IS NOT NULL THEN 'utf-8'
            WHEN NOT list_contains(bytes, 152) THEN 'windows-1251'
            ELSE 'unknown' END AS encoding
FROM repo_files
WHERE origin = 'checkout' AND NOT contains('/' || path, '/.')
