WITH lines AS (
    SELECT line, count(*) AS copies, string_split(line, '|') AS fields
    FROM named_export WHERE listing = 'repositories' GROUP BY line
), judged AS (
    SELECT *, len(fields) = 3 AND fields[1] <> '' AS accepted,
           (SELECT min(line) FROM named_export WHERE listing = 'paths') || '/' || fields[1] AS place
    FROM lines
)
SELECT line, copies, accepted,
       if(accepted, string_split(if(suffix(place, '/'), place[:-2], place), '/')[-1], NULL) AS name,
       if(accepted, place, NULL) AS path,
       CASE WHEN NOT accepted THEN NULL
            WHEN fields[2] = 'hg' THEN 'Repository::Mercurial'
            WHEN fields[2] = 'git' THEN 'Repository::Git'
            ELSE fields[2] END AS type,
       if(accepted, nullif(fields[3], ''), NULL) AS email
FROM judged
