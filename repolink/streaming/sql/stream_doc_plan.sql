-- uses: plan_doc_refresh
SELECT identifier, action, tag, link_id, root_url
FROM plan_doc_refresh LEFT JOIN doc_targets USING (identifier)
