-- uses: rank_versions, release_sightings
WITH releases AS (
    SELECT root_url, tag, version_rank, make_timestamp(epoch_us(min(seen_at)))::DATE AS day
    FROM release_sightings JOIN rank_versions USING (root_url, tag)
    GROUP BY root_url, tag, version_rank),
periods AS (
    SELECT root_url, picked AS tag, min(day) AS valid_from, count(*) - 1 AS n_passed_over
    FROM (SELECT *, arg_min(tag, version_rank) OVER (PARTITION BY root_url ORDER BY day) AS picked
          FROM releases)
    GROUP BY root_url, picked)
SELECT root_url, tag, valid_from,
       lead(valid_from) OVER (PARTITION BY root_url ORDER BY valid_from) AS valid_to, n_passed_over
FROM periods
