-- uses: doc_refresh
SELECT path, content, false AS restored FROM doc_refresh
UNION ALL
SELECT path, content, true
FROM doc_files
WHERE split_part(path, '/', 1) NOT IN (SELECT split_part(path, '/', 1) FROM doc_refresh)
