-- uses: release_sightings
WITH releases AS (
    SELECT release_date, root_url, tag,
           bool_and(coalesce(seen_at > tagged_at + INTERVAL 24 HOURS, false)) AS is_late
    FROM release_sightings
    GROUP BY ALL
)
SELECT release_date, count(*) AS n_releases, count(DISTINCT root_url) AS n_repos,
       count(*) FILTER (is_late) AS n_late
FROM releases
GROUP BY release_date
