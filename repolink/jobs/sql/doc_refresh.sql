-- uses: successful_builds, prepare_docs
WITH files AS (SELECT * FROM successful_builds JOIN prepare_docs USING (identifier, tag)),
layers AS (
    SELECT 1 AS layer, path, content
    FROM doc_files
    WHERE split_part(path, '/', 1) NOT IN (
            SELECT identifier FROM plan_doc_refresh WHERE action = 'purge')
      AND NOT EXISTS (FROM successful_builds WHERE prefix(path, identifier || '/html/'))
    UNION ALL
    SELECT 2, identifier || '/tag', encode(tag || chr(10)) FROM successful_builds
    UNION ALL
    SELECT 2, identifier || '/' || path, content FROM files
    WHERE origin = 'tool' AND prefix(path, 'html/')
    UNION ALL
    SELECT 3, identifier || '/html/' || pdf, content FROM files
    WHERE origin = 'tool' AND path = 'latex/refman.pdf' AND identifier IN (
        SELECT identifier FROM files WHERE origin = 'checkout' AND path = 'Makefile')
)
SELECT path, content FROM layers QUALIFY layer = max(layer) OVER (PARTITION BY path)
