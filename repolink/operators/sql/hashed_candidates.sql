-- uses: entitlements
SELECT DISTINCT name, project_id, path, type FROM entitlements WHERE is_exact AND forge = 'hashed'
