-- uses: doc_refresh
WITH files AS (
    SELECT *, split_part(path, '/', 1) NOT IN (
        SELECT split_part(identifier, '/', 1) FROM successful_builds) AS is_old
    FROM doc_refresh
)
SELECT path, content,
       is_old AND count_if(is_old) OVER () < (SELECT count(*) FROM doc_files) AS moved
FROM files
