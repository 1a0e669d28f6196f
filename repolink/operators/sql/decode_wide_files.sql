-- Each file is read in all four encodings. A surrogate pair becomes one code point at its first
-- unit and -1 at its second, so that only unpaired surrogates are left.
-- uses: file_encodings
WITH suspects AS (
    FROM file_encodings WHERE list_contains(bytes, 0) OR bytes[:2] IN ([255, 254], [254, 255])
), encodings(turn, name, weights) AS (VALUES
    (1, 'utf-32le', [1, 256, 65536, 16777216]), (2, 'utf-32be', [16777216, 65536, 256, 1]),
    (3, 'utf-16le', [1, 256]), (4, 'utf-16be', [256, 1])
), split AS (
    SELECT root_url, tag, path, turn, name,
           [list_sum([bytes[first + n - 1]::BIGINT * weights[n] FOR n IN range(1, len(weights) + 1)])
            FOR first IN range(1, len(bytes), len(weights))] AS units
    FROM suspects JOIN encodings ON len(bytes) % len(weights) = 0
), joined AS (
    SELECT *, [point FOR point IN [
        CASE WHEN turn <= 2 THEN units[n]
             WHEN units[n] >> 10 = 54 AND units[n + 1] >> 10 = 55
                 THEN 65536 + (units[n] & 1023) * 1024 + (units[n + 1] & 1023)
             WHEN units[n] >> 10 = 55 AND units[n - 1] >> 10 = 54 THEN -1
             ELSE units[n] END FOR n IN range(1, len(units) + 1)] IF point >= 0] AS points
    FROM split
), answers AS (
    SELECT *, points[1] = 65279 AS has_mark
    FROM joined
    WHERE list_bool_and([point BETWEEN 1 AND 1114111 AND point >> 11 <> 27 FOR point IN points])
      AND (has_mark
           OR turn > 2 AND 2 * len([p FOR p IN points IF p BETWEEN 9 AND 1279]) > len(points))
    QUALIFY row_number() OVER (PARTITION BY root_url, tag, path ORDER BY has_mark DESC, turn) = 1
)
SELECT root_url, tag, path, coalesce(name, 'binary') AS encoding, has_mark IS TRUE AS has_mark,
       array_to_string([chr(point::INT) FOR point IN points[1 + answers.has_mark::INT:]], '') AS text
FROM suspects LEFT JOIN answers USING (root_url, tag, path)
