-- Each replacement of a call adds one link to the symbols, so those links count them.
WITH symbols AS (
    SELECT coalesce(list(name ORDER BY len(name) DESC), []) AS names
    FROM (SELECT DISTINCT regexp_extract(path, '^html/class_([a-z]+)\.html$', 1) AS name
          FROM repo_files WHERE origin = 'tool')
    WHERE name <> ''
), steps AS (
    SELECT root_url, tag, path, suffix(path, '.html') AS is_page, try(decode(content)) AS given,
           if(is_page, '(?ms)^<ul>$.*?(^</ul>$\n?|\z)', '(?ms)^\.menu a \{$.*?(^\}$\n?|\z)')
               AS block,
           regexp_replace(given, block, '', 'g') AS cut
    FROM repo_files
    WHERE origin = 'tool' AND (suffix(path, '.html') OR suffix(path, '.css'))
), linked AS (
    SELECT *, list_reduce(list_prepend(cut, if(is_page, names, [])), lambda page, name: replace(
        page, name || '(', '<a href="/symbols#' || name || '">' || name || '</a>(')) AS page
    FROM steps, symbols
)
SELECT root_url, tag, path, if(is_page, replace(page, 'href="/', 'href="$BASE/'), page) AS text,
       len(regexp_extract_all(given, block)) AS n_blocks,
       len(string_split(page, '/symbols#')) - len(string_split(cut, '/symbols#'))
           + if(is_page, len(string_split(page, 'href="/')) - 1, 0) AS n_edits
FROM linked
