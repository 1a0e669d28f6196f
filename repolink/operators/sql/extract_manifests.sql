-- uses: transcode_files
WITH safe AS (
    SELECT root_url, tag,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_full_match(line, '(BASEDIR|PKGS)=[A-Za-z0-9 +.-]+')
               AND NOT contains(line, '..')] AS lines,
           [line[9:] FOR line IN lines IF prefix(line, 'BASEDIR')] AS bases,
           flatten([regexp_extract_all(line[6:], '[^ ]+')
                    FOR line IN lines IF prefix(line, 'PKGS')]) AS words
    FROM transcode_files WHERE path = 'valadoc_env'
)
SELECT root_url, tag,
       coalesce(array_to_string(bases, ','), '') AS basedirs,
       coalesce(array_to_string(words, ' '), '') AS pkgs,
       coalesce(array_to_string(['--pkg=' || word FOR word IN words], ' '), '') AS package_flags
FROM safe
