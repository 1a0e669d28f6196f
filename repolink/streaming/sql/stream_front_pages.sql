-- uses: splice_readmes
SELECT root_url, tag, path AS readme_path, text
FROM splice_readmes LEFT JOIN render_readmes USING (root_url, tag)
