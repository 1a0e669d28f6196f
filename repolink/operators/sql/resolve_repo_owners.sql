-- uses: forge_repos, owner_addresses
SELECT DISTINCT forge, path, email, user_id
FROM forge_repos JOIN owner_addresses USING (email)
WHERE forge = 'hashed' OR status = 1
