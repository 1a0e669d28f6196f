-- The tool files that are valid UTF-8, with their lines. A line includes its line feed.
SELECT *, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS lines
FROM (SELECT root_url, tag, path, try(decode(content)) AS text
      FROM repo_files WHERE origin = 'tool')
WHERE text IS NOT NULL
