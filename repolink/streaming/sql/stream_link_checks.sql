-- uses: broken_links, mislinked_links
SELECT id AS link_id, project_id,
       CASE WHEN id IN (SELECT link_id FROM broken_links) THEN 'broken'
            WHEN id IN (SELECT link_id FROM mislinked_links) THEN 'mislinked'
            WHEN project_id NOT IN (SELECT id FROM tracker_projects) THEN 'no_project'
            WHEN family IS NULL THEN 'unchecked'
            ELSE 'ok' END AS verdict
FROM link_stores
