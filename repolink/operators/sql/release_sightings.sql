-- The sightings of release tags, each with its UTC date.
SELECT *, make_timestamp(epoch_us(coalesce(tagged_at, seen_at)))::DATE AS release_date
FROM repo_tags
WHERE regexp_matches(tag, '^v?[0-9]+\.[0-9]+\.[0-9]+')
