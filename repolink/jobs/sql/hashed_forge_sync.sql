-- The ids of new links are open, so only old_id is stated.
-- uses: plan_hashed_sync
SELECT id AS old_id, * EXCLUDE (id) FROM repo_links ANTI JOIN plan_hashed_sync ON link_id = id
UNION ALL
SELECT NULL, project_id, path, path, type, '', true FROM plan_hashed_sync WHERE action = 'insert'
