-- uses: extract_manifests
SELECT DISTINCT root_url, tag, path, octet_length(content) AS n_bytes
FROM repo_files
JOIN (SELECT root_url, tag, unnest(string_split(basedirs, ',')) AS base FROM extract_manifests)
    USING (root_url, tag)
WHERE origin = 'checkout' AND (suffix(path, '.vala') OR suffix(path, '.vapi'))
  AND base <> '' AND (base = '.' OR prefix(path, base || '/'))
