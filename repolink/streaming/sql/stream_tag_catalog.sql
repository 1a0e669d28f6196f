SELECT root_url, tag, make_timestamp(epoch_us(min(tagged_at))) AS tagged_at,
       make_timestamp(epoch_us(min(seen_at))) AS first_seen,
       make_timestamp(epoch_us(max(seen_at))) AS last_seen,
       count(DISTINCT seen_at) AS sightings
FROM repo_tags
GROUP BY root_url, tag
