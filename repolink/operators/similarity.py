"""Exact string similarity join with an edit distance threshold.

If a word is split into ``max_edits + 1`` segments, any string within the threshold contains one
segment unchanged, at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Only
strings in the same segment bucket therefore need to be compared. Buckets can be skewed, e.g. when
many names start with "lib". In that case the shared segment is removed and the remainder is split
again. If too little remains to split, a salted join distributes the comparisons across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    get,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    log,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from repolink.scaling import (
    anti_join,
    materialize,
    materialize_counted,
    salted_join,
    skew_join,
    union_all,
)

# A bucket is compared without further splitting once either side has at most this many strings.
BUCKET_WIDTH = 32


def similar_project_names(
    repos: DataFrame, projects: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find similar project names, ignoring case, for each repo name without an exact match."""
    return find_similar_names(anti_join(repos, projects, "name"), projects, max_edits)


def find_similar_names(
    repos: DataFrame, projects: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return similar (repo_name, project_name) pairs with their case-insensitive ``distance``."""

    def normalize_names(df: DataFrame) -> DataFrame:
        return df.select("name").distinct().select("name", lower("name"))

    probes = materialize(normalize_names(repos).toDF("repo_name", "probe"), "probes")
    words = normalize_names(projects).toDF("project_name", "word")
    pairs = materialize(
        find_similar_pairs(probes.select("probe"), words.select("word"), max_edits),
        "near",
    )
    name_pairs = salted_join(salted_join(pairs, probes, "probe"), words, "word")
    return name_pairs.select("repo_name", "project_name", "distance")


def find_similar_pairs(
    probes: DataFrame,
    words: DataFrame,
    max_edits: int,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Return distinct (``probe``, ``word``) pairs within ``max_edits``, with their ``distance``.

    Args:
        probes: DataFrame with a single string column. This should be the smaller side.
        words: DataFrame with a single string column.
        max_edits: Maximum number of code point insertions, deletions and substitutions.
        bucket_width: Threshold for splitting a bucket. Affects performance only, not the result.
    """
    combined = union_all(
        df.toDF("text").distinct().withColumn("is_probe", lit(is_probe))
        for df, is_probe in ((probes, True), (words, False))
    )
    null_boundaries = lit(None).cast("array<int>")
    strings = combined.withColumns(
        {"rest": col("text"), "bucket": lit(0), "cuts": null_boundaries}
    )
    is_probe = col("is_probe")
    pairs = []
    while True:
        strings = materialize(_bucket_by_segment(strings, max_edits), "segments")
        width = least(count_if(is_probe), count_if(~is_probe)).alias("width")
        buckets = strings.groupBy("bucket").agg(width)
        oversized = buckets.filter(col("width") > bucket_width)
        skewed_buckets, n_skewed = materialize_counted(oversized, "crowded")
        if n_skewed:
            skewed_words = skew_join(
                strings.filter(~is_probe), skewed_buckets, "bucket", "left_semi"
            )
            skewed_buckets, n_skewed = materialize_counted(
                _compute_segment_boundaries(skewed_words, max_edits + 1), "cuts"
            )

        ready_probes = skew_join(
            strings.filter(is_probe), skewed_buckets, "bucket", "left_anti"
        )
        pairs.append(
            _compare_within_buckets(ready_probes, strings.filter(~is_probe), max_edits)
        )
        if not n_skewed:
            return union_all(pairs).distinct()
        strings = skew_join(strings, skewed_buckets, "bucket").distinct()


def _compare_within_buckets(
    probes: DataFrame, words: DataFrame, max_edits: int
) -> DataFrame:
    """Return the similar pairs in each bucket, using the short remainders as a cheap prefilter."""
    probes = probes.select("bucket", "text", "rest").toDF(
        "bucket", "probe", "probe_rest"
    )
    words = words.select("bucket", "text", "rest").toDF("bucket", "word", "word_rest")
    is_candidate = levenshtein("probe_rest", "word_rest", max_edits) >= 0
    distance = when(is_candidate, levenshtein("probe", "word", max_edits)).alias(
        "distance"
    )
    scored_pairs = salted_join(probes, words, "bucket").select(
        "probe", "word", distance
    )
    return scored_pairs.filter(col("distance") >= 0)


def _compute_segment_boundaries(words: DataFrame, n_segments: int) -> DataFrame:
    """Compute each bucket's next segment offsets so that all segments are equally selective.

    Equal-length segments would be wasted on a long common prefix. A bucket is omitted if its words
    differ at too few positions to fill every segment; the alphabet size then bounds its word count.
    """
    chars = words.select(
        "bucket", posexplode(split("rest", "")).alias("place", "letter")
    )
    n_words = col("count")
    entropy = col("variety")
    position_entropy = (
        chars.groupBy("bucket", "place", "letter")
        .count()
        .groupBy("bucket", "place")
        .agg(log(F.sum(n_words) ** 2 / F.sum(n_words**2)).alias("variety"))
        .filter(entropy > 0)
    )
    bucket_window = Window.partitionBy("bucket")
    cumulative_entropy = (
        F.sum(entropy).over(bucket_window.orderBy("place")) - entropy / 2
    )
    segment = floor(
        cumulative_entropy / F.sum(entropy).over(bucket_window) * n_segments
    )
    return (
        position_entropy.withColumn("segment", segment)
        .groupBy("bucket", "segment")
        .agg(F.min("place").alias("start"))
        .groupBy("bucket")
        .agg(sort_array(collect_list("start")).alias("cuts"))
        .filter(size("cuts") == n_segments)
    )


def _bucket_by_segment(strings: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one sub-bucket per segment that it could share with a match."""
    # In a probe `length_diff` longer than the word, segment i appears offset by `shift`. Only
    # placements with at most i edits before the segment and max_edits - i after it are needed.
    probe_placements = [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    word_placements = [(segment, 0, 0) for segment in range(max_edits + 1)]
    placements = when(col("is_probe"), _placements_literal(probe_placements)).otherwise(
        _placements_literal(word_placements)
    )

    word_length = length("rest") - col("extra")

    def get_boundary(segment: Column) -> Column:
        uniform_offset = floor(word_length * segment / (max_edits + 1)).cast("int")
        precomputed_offset = when(segment > 0, get("cuts", segment))
        return least(coalesce(precomputed_offset, uniform_offset), word_length) + col(
            "shift"
        )

    start = get_boundary(col("segment"))
    end = get_boundary(col("segment") + 1)
    segment_text = substr("rest", start + 1, end - start)
    return (
        strings.select("*", inline(placements))
        .filter((word_length >= 0) & (start >= 0) & (end <= length("rest")))
        .select(
            "text",
            "is_probe",
            xxhash64("bucket", word_length, "segment", segment_text).alias("bucket"),
            concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
        )
    )


def _placements_literal(placements: list[tuple[int, int, int]]) -> Column:
    structs = array(*[struct(*map(lit, placement)) for placement in placements])
    return structs.cast("array<struct<segment: int, extra: int, shift: int>>")
