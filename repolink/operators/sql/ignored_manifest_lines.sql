-- uses: transcode_files
WITH lines AS (
    SELECT root_url, tag, generate_subscripts(pieces, 1)::INT AS line_number, unnest(pieces) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS pieces
          FROM transcode_files WHERE path = 'valadoc_env')
)
SELECT *, CASE WHEN split_part(line, '=', 1) NOT IN ('BASEDIR', 'PKGS') THEN 'misspelled_key'
               WHEN line IN ('BASEDIR=', 'PKGS=') THEN 'no_value'
               WHEN contains(line, '..') THEN 'leaves_the_tree'
               WHEN regexp_full_match(line, '[A-Z]+=[A-Za-z0-9 +.-]+\r') THEN 'carriage_return'
               ELSE 'unsafe_character' END AS reason
FROM lines
WHERE regexp_matches(line, '(?i)^[ \t\x{FEFF}]*(BASEDIR|PKGS)[ \t]*=')
  AND (contains(line, '..') OR NOT regexp_full_match(line, '(BASEDIR|PKGS)=[A-Za-z0-9 +.-]+'))
