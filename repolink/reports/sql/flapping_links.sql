-- uses: link_plans
SELECT forge, project_id, path,
       EXISTS (SELECT 1 FROM link_plans d
               WHERE d.forge = i.forge AND d.reason = 'broken'
                 AND d.project_id = i.project_id AND d.path = i.path) AS already_flapping
FROM link_plans i
WHERE action = 'insert'
  AND (forge = 'hashed' OR type IN ('Mercurial', 'Repository::Mercurial'))
  AND if(forge = 'hashed', path, rtrim(path, '/') || '/.hg') NOT IN (SELECT path FROM storage_dirs)
