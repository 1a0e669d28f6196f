-- uses: entitlements
SELECT forge, project_id, path, bool_or(is_exact) AS exact_match FROM entitlements GROUP BY ALL
