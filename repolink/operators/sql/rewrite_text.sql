-- Only an index page meets two rules, so a second step is enough.
WITH rules(ending, pattern, replacement, scope) AS (VALUES
    ('.html', 'href="/', 'href="$BASE/', 'g'),
    ('.css', 'font-size: [0-9]+px', 'font-size: inherit', 'g'),
    ('.conf', '^OUTPUT_LANGUAGE.*$', 'OUTPUT_LANGUAGE = Russian', ''),
    ('.tex', '\\usepackage(\[[a-z]+\])?\{babel\}', '\\usepackage[english,russian]{babel}', '')),
first_step AS (
    SELECT root_url, tag, path, string_split(try(decode(content)), chr(10)) AS given,
           [if(scope = 'g', regexp_replace(line, pattern, replacement, 'g'),
               regexp_replace(line, pattern, replacement)) FOR line IN given] AS lines,
           list_sum([if(scope = 'g', len(regexp_extract_all(line, pattern)),
                        regexp_matches(line, pattern)::INT) FOR line IN given]) AS n_first
    FROM repo_files JOIN rules ON suffix(path, ending)
    WHERE origin = 'tool')
SELECT root_url, tag, path,
       array_to_string(if(suffix(path, 'index.html'),
           [regexp_replace(line, '\$BASE/login', '$BASE/account') FOR line IN lines], lines),
           chr(10)) AS text,
       (n_first + len([line FOR line IN lines
                       IF suffix(path, 'index.html') AND contains(line, '$BASE/login')]))::BIGINT
           AS n_edits
FROM first_step
