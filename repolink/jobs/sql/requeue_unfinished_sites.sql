-- uses: plan_doc_refresh
WITH files AS (
    SELECT path, content, make_timestamp(epoch_us(modified_at)) AS written
    FROM doc_files LEFT JOIN doc_file_times USING (path))
SELECT identifier, tag,
       if(page.content IS NULL, 'no_front_page', 'old_site') AS cause,
       marker.written AS marker_at, page.written AS page_at
FROM plan_doc_refresh
JOIN files marker ON marker.path = identifier || '/tag'
LEFT JOIN files page ON page.path = identifier || '/html/index.html'
WHERE action = 'up_to_date' AND (page.content IS NULL OR page.written < marker.written)
