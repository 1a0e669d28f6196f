-- uses: broken_links
SELECT ((link_id % 64 + 64) % 64)::INT AS batch, count(*) AS n_ids,
       string_agg(link_id, ',' ORDER BY link_id) AS ids
FROM broken_links
GROUP BY batch
