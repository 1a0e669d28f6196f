-- uses: link_plans
SELECT * EXCLUDE (forge) FROM link_plans WHERE forge = 'hashed'
