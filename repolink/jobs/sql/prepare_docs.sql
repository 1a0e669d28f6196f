-- uses: build_orders, transcode_files, patch_latex_files, overlay_settings, patch_stylesheets
-- uses: splice_readmes
WITH copies AS (
    SELECT identifier, tag, origin, path, content
    FROM build_orders JOIN repo_files USING (root_url, tag)
), styled AS (
    SELECT * FROM build_orders SEMI JOIN copies USING (identifier) WHERE generator = 'doxygen'
), edits AS (
    SELECT identifier, tag, 'checkout' AS origin, path, text
    FROM build_orders JOIN transcode_files USING (root_url, tag)
    UNION ALL SELECT identifier, tag, 'tool', path, text
    FROM build_orders JOIN patch_latex_files USING (root_url, tag)
    UNION ALL SELECT identifier, tag, 'tool', 'doxygen.conf', text
    FROM styled JOIN overlay_settings USING (identifier, tag)
    UNION ALL SELECT identifier, tag, 'tool', 'html/doxygen.css', text
    FROM styled JOIN patch_stylesheets USING (root_url, tag)
    UNION ALL SELECT identifier, tag, 'tool', 'html/index.html', text
    FROM styled JOIN splice_readmes USING (root_url, tag)
    UNION ALL SELECT identifier, tag, 'tool', 'footer.html', footer || chr(10) FROM styled
)
SELECT identifier, tag, origin, path, coalesce(encode(text), content) AS content
FROM copies FULL JOIN edits USING (identifier, tag, origin, path)
