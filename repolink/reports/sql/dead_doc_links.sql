WITH hrefs AS (
    SELECT path AS page,
           unnest(regexp_extract_all(try(decode(content)), 'href="([^"]*)"', 1)) AS href
    FROM doc_files WHERE suffix(path, '.html')
), links AS (
    SELECT page, split_part(split_part(href, '#', 1), '?', 1) AS link FROM hrefs
), resolved AS (
    SELECT page, list_reduce(
        [''] || string_split(page, '/')[:-2] || string_split(link, '/'),
        lambda place, segment: CASE WHEN segment IN ('', '.') THEN place
                                    WHEN segment = '..' THEN regexp_replace(place, '/[^/]*$', '')
                                    ELSE place || '/' || segment END)[2:] AS target
    FROM links
    WHERE link <> '' AND NOT prefix(link, '/') AND NOT contains(link, ':')
)
SELECT page, target, count(*) AS n_links
FROM resolved
WHERE target NOT IN (SELECT path FROM doc_files)
GROUP BY page, target
