-- uses: latest_release, extract_manifests
WITH RECURSIVE needs AS (
    SELECT DISTINCT root_url, unnest(regexp_extract_all(pkgs, '[^ ]+')) AS package
    FROM extract_manifests JOIN latest_release USING (root_url, tag)
), provides AS (
    SELECT DISTINCT root_url, string_split(path, '/')[-1][:-6] AS package
    FROM repo_files JOIN latest_release USING (root_url, tag)
    WHERE origin = 'checkout' AND suffix(path, '.vapi')
), reached(root_url, package, depth) USING KEY (root_url, package) AS (
    SELECT root_url, package, 1 FROM needs
    UNION ALL
    SELECT DISTINCT r.root_url, n.package, r.depth + 1
    FROM reached r
    JOIN provides p ON p.package = r.package
    JOIN needs n ON n.root_url = p.root_url
    ANTI JOIN recurring.reached k ON k.root_url = r.root_url AND k.package = n.package
)
SELECT *, package IN (SELECT package FROM provides) AS provided FROM reached
