-- A line is in a block if the last opening line is later than the last closing line before it.
-- uses: tool_texts
WITH sheets AS (SELECT * FROM tool_texts WHERE path = 'html/doxygen.css'),
numbered AS (
    SELECT root_url, tag, n, line, rtrim(line, chr(10)) AS bare
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM sheets)
), without_headers AS (
    SELECT * FROM numbered
    WINDOW so_far AS (PARTITION BY root_url, tag ORDER BY n)
    QUALIFY max(if(bare = 'h1.groupheader {', n, 0)) OVER so_far <= coalesce(
        max(if(bare = '}', n, 0)) OVER (so_far ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 0)
), without_anchors AS (
    SELECT * FROM without_headers
    WINDOW so_far AS (PARTITION BY root_url, tag ORDER BY n)
    QUALIFY max(if(bare = 'a {', n, 0)) OVER so_far <= coalesce(
        max(if(bare = '}', n, 0)) OVER (so_far ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW), 0)
)
SELECT root_url, tag, coalesce(
    string_agg(if(bare = 'body, table, div, p, dl {', replace(line, bare, 'table, p, dl {'), line),
               '' ORDER BY n), '') AS text
FROM sheets LEFT JOIN without_anchors USING (root_url, tag)
GROUP BY root_url, tag
