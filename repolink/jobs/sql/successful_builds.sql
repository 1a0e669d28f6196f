-- The orders whose tree has a readable front page.
-- uses: build_orders
SELECT * FROM build_orders
SEMI JOIN (SELECT * FROM repo_files
           WHERE origin = 'tool' AND path = 'html/index.html' AND content IS NOT NULL)
    USING (root_url, tag)
