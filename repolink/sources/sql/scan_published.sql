SELECT entry AS identifier,
       max(rtrim(try(decode(content)), chr(10))) FILTER (path = entry || '/tag') AS tag,
       count(*) AS n_files,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS n_bytes
FROM (SELECT *, split_part(path, '/', 1) AS entry FROM doc_files)
WHERE NOT prefix(entry, '.')
GROUP BY entry
