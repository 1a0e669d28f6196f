-- uses: audit_log
WITH kinds AS (
    SELECT job, unnest(['broken', 'mislinked', 'new']) AS action,
           (SELECT count(*) FROM repo_links) AS stock
    FROM (VALUES ('hashed'), ('named')) syncs(job)
    UNION ALL
    SELECT 'docs', unnest(['purge', 'unreachable', 'no_tags', 'up_to_date', 'build']),
           (SELECT count(*) FROM scan_published)
), counted AS (
    SELECT job, action, stock, count(subject) AS n
    FROM kinds LEFT JOIN audit_log USING (job, action)
    GROUP BY ALL
)
SELECT job, action, n,
       coalesce(sum(if(action IN ('broken', 'mislinked', 'purge'), n, 0)) OVER (PARTITION BY job)
                / nullif(stock, 0), 0)::DOUBLE AS delete_fraction,
       delete_fraction > 0.2 AS refused
FROM counted
