-- uses: transcode_files
WITH picked AS (
    SELECT root_url, tag, path, text,
           replace(replace(replace(replace(
               text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;') AS escaped
    FROM transcode_files
    WHERE NOT contains(path, '/') AND lower(path[:6]) = 'readme'
    QUALIFY path = min(path) OVER (PARTITION BY root_url, tag)
), rendered AS (
    SELECT *, [
        replace(regexp_replace(t, 'https?://[^ \t\n]*', '<a href="\0">\0</a>', 'g'),
                chr(10), '<br>' || chr(10))
        || if(t = '' OR suffix(t, chr(10)), '', '<br>')
        FOR t IN [text, escaped]] AS pages
    FROM picked
)
SELECT root_url, tag, path, pages[1] AS html, pages[2] AS escaped_html FROM rendered
