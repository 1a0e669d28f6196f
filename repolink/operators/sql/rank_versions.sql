-- A spelling becomes a list of weights: per run, its characters, a 0, its number's length and
-- its number's digits. Lists compare element by element.
-- uses: release_sightings
WITH weighed AS (
    SELECT tag, [
        flatten([
            [CASE WHEN c = '~' THEN -1
                  WHEN regexp_matches(c, '[A-Za-z]') THEN unicode(c)
                  ELSE unicode(c) + 256 END
             FOR c IN regexp_extract_all(run, '[^0-9]')]
            || [0, len(ltrim(regexp_extract(run, '[0-9]+'), '0'))::INT]
            || [d::INT FOR d IN regexp_extract_all(ltrim(regexp_extract(run, '[0-9]+'), '0'), '.')]
            FOR run IN regexp_extract_all(spelling, '[^0-9]+[0-9]*|[0-9]+')
        ]) || [0]
        FOR spelling IN [regexp_replace(tag, '(\.[A-Za-z~][A-Za-z0-9~]*)+$', ''), tag]
    ] AS weights
    FROM (SELECT DISTINCT tag FROM release_sightings)
)
SELECT root_url, tag,
       row_number() OVER (PARTITION BY root_url ORDER BY weights DESC, tag DESC) AS version_rank
FROM (SELECT DISTINCT root_url, tag FROM release_sightings) JOIN weighed USING (tag)
