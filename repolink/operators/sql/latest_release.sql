-- uses: rank_versions
SELECT root_url, tag FROM rank_versions WHERE version_rank = 1
