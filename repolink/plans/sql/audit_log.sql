-- uses: link_plans, plan_doc_refresh
SELECT forge AS job, reason AS action, coalesce(link_id, project_id)::VARCHAR AS subject,
       path AS detail
FROM link_plans
UNION ALL
SELECT 'docs', action, identifier, tag FROM plan_doc_refresh
