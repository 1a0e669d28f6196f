-- Each link with its family and the directories that its two paths depend on.
SELECT *,
       CASE WHEN type IN ('Git', 'Repository::Git') THEN 'Git'
            WHEN type IN ('Mercurial', 'Repository::Mercurial') THEN 'Mercurial' END AS family,
       CASE family WHEN 'Git' THEN '' WHEN 'Mercurial' THEN '/.hg' END AS ending,
       nullif(rtrim(url, '/'), '') || ending AS url_store,
       nullif(rtrim(root_url, '/'), '') || ending AS root_store
FROM repo_links
