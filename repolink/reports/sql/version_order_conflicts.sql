-- uses: rank_versions
WITH numbered AS (
    SELECT *, regexp_full_match(tag, 'v?[0-9]+\.[0-9]+\.[0-9]+') AS is_plain,
           [{'digits': len(ltrim(n, '0')), 'value': ltrim(n, '0')}
            FOR n IN regexp_extract_all(tag, '[0-9]+')[:3]] AS numbers
    FROM rank_versions
), best_plain AS (
    SELECT * FROM numbered WHERE is_plain
    QUALIFY row_number() OVER (PARTITION BY root_url ORDER BY numbers DESC, tag DESC) = 1
)
SELECT root_url, c.tag AS chosen_tag, p.tag AS plain_tag,
       if(p.numbers > c.numbers, 'prefix', 'suffix') AS cause
FROM numbered c JOIN best_plain p USING (root_url)
WHERE c.version_rank = 1 AND (p.numbers > c.numbers OR (p.numbers = c.numbers AND NOT c.is_plain))
