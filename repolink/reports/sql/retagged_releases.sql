-- uses: doc_targets, scan_published
SELECT identifier, root_url, tag, make_timestamp(epoch_us(min(tagged_at))) AS first_made,
       make_timestamp(epoch_us(max(tagged_at))) AS last_made
FROM doc_targets JOIN scan_published USING (identifier) JOIN repo_tags USING (root_url, tag)
GROUP BY identifier, root_url, tag
HAVING count(DISTINCT tagged_at) > 1
