"""Detect and remove benchmark contamination in training text.

The benchmark's word windows (n-grams) are broadcast as a hash table. Every document window is
looked up by hash, and each hit is verified by comparing the words to rule out collisions. This runs
as built-in functions in a single scan, and shuffles only one row per document, without its text.

Text is split into words on non-alphanumeric ASCII characters, and only A to Z are lowercased.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode_outer,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from repolink.errors import InvalidSetting
from repolink.llm.documents import document_key
from repolink.scaling import materialize, union_all

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Hash table overhead per window and per associated item id, excluding the text itself.
_ENTRY_BYTES = 64
# Windows per chunk. A window's row carries only its chunk's words, however long the text is.
_STRETCH = 256


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for contamination detection.

    Attributes:
        window_words: Window length in words. A shorter, non-empty item forms a single window.
        min_percent: Minimum percentage of matched words for a document to be contaminated. At
            least one word must match.
        max_broadcast_bytes: Approximate size limit per broadcast. A larger benchmark is split into
            partitions, and the documents are scanned once for each. Does not affect the result.
    """

    window_words: int = 13
    min_percent: float = 5
    max_broadcast_bytes: int = 256 << 20

    def __post_init__(self):
        if self.window_words < 1 or self.max_broadcast_bytes < 1:
            raise InvalidSetting("the window and the broadcast limit must be positive")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` (item_id, text).

    Null text has no words. Rows with the same id and text are reported once, and null is treated
    as a regular id. A benchmark item with a null id still matches, but is omitted from ``item_ids``.

    Returns:
        ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by a benchmark window; their
        ``spans`` as half-open word index ranges [``start``, ``stop``); the matching ``item_ids`` as
        sorted strings; and the ``contaminated`` flag.
    """
    report = _build_report(_scan_for_hits(docs, benchmark, settings), settings)
    return report.select("document.doc_id", *report.drop("document").columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each row is evaluated on its own text."""
    report = _build_report(
        _scan_for_hits(docs, benchmark, settings).dropna(subset="hit"), settings
    )
    contaminated = materialize(
        report.filter("contaminated").select("document"), "contaminated"
    )
    return docs.join(
        contaminated, document_key(docs) == contaminated["document"], "left_anti"
    )


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return all rows, with matched words and their trailing separators removed from ``text``."""
    report = _build_report(
        _scan_for_hits(docs, benchmark, settings).dropna(subset="hit"), settings
    )
    doc_spans = materialize(report.select("document", "spans"), "spans")
    rows = docs.select(struct("*").alias("row"), document_key(docs).alias("document"))
    text, spans = col("row.text"), col("spans")
    cleaned_text = when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    cleaned_row = col("row").withField("text", cleaned_text).alias("row")
    return rows.join(doc_spans, "document", "left").select(cleaned_row).select("row.*")


def _scan_for_hits(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    windows = materialize(_windows(benchmark, settings.window_words), "windows")
    n_bytes, lengths = windows.agg(F.sum("n_bytes"), collect_set("length")).first()
    n_parts = math.ceil((n_bytes or 1) / settings.max_broadcast_bytes)
    probes = _hash_windows(docs, sorted(lengths) or [settings.window_words])
    parts = [
        windows.filter(pmod("hash", lit(n_parts)) == part) for part in range(n_parts)
    ]
    # Materializing a partition's hits frees its hash table before the next one is broadcast.
    materialized_hits = [
        materialize(_find_verified_hits(probes, part), "hits") for part in parts[1:]
    ]
    return union_all([_find_verified_hits(probes, parts[0]), *materialized_hits])


def _build_report(hits: DataFrame, settings: ContaminationSettings) -> DataFrame:
    def sorted_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(arrays)))

    hit_indices = transform(
        collect_set("hit"), lambda hit: sequence(hit["first"], hit["last"])
    )
    per_document = hits.groupBy("document", "n_words").agg(
        sorted_union(hit_indices).alias("hit_words"),
        sorted_union(collect_set("item_ids")).alias("item_ids"),
    )
    n_hit = size("hit_words").cast("bigint")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= settings.min_percent * col("n_words")
    )
    return per_document.select(
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        _to_spans(col("hit_words")).alias("spans"),
        "item_ids",
        is_contaminated.alias("contaminated"),
    )


def _split_words(text: str) -> Column:
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(f"[^{_SEPARATORS}]+"), 0)


def _window_hash(length: int) -> Column:
    """Hash ``length`` words from ``start``. Out-of-range positions do not affect the hash."""
    return xxhash64(
        *(get("word_hashes", col("start") + offset) for offset in range(length))
    )


def _window_text(length: Column) -> Column:
    return array_join(F.slice("words", col("start") + 1, length), " ")


def _explode_windows(rows: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Explode each row into one row per window (at least one), and add ``n_words``.

    ``start`` is the window's offset in the ``words`` chunk, and ``n_before`` is the chunk's offset
    in the text.
    """

    def last_start(words_col: str) -> Column:
        return greatest(size(words_col) - shortest, lit(0))

    def build_chunk(n_before: Column) -> Column:
        words = F.slice("text", n_before + 1, _STRETCH + longest - 1)
        return struct(n_before.alias("n_before"), words.alias("words"))

    chunks = transform(sequence(lit(0), last_start("text"), lit(_STRETCH)), build_chunk)
    n_words = size("text").cast("bigint").alias("n_words")
    starts = sequence(lit(0), least(last_start("words"), lit(_STRETCH - 1)))
    return (
        rows.withColumn("text", _split_words("text"))
        .select(*rows.drop("text").columns, n_words, chunks.alias("stretches"))
        .select(*rows.drop("text").columns, "n_words", inline_outer("stretches"))
        .withColumn("word_hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("start", explode_outer(starts))
    )


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Return each distinct ``window`` with its ``length``, ``hash`` and the items containing it."""
    items = benchmark.select(col("item_id").cast("string"), "text")
    windows = _explode_windows(items, length, length).select(
        "item_id",
        _window_text(lit(length)).alias("window"),
        least(size("words"), lit(length)).alias("length"),
        _window_hash(length).alias("hash"),
    )
    entry_text = concat_ws("", "window", "item_ids")
    return (
        windows.filter(col("length") > 0)
        .groupBy("hash", "window", "length")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn(
            "n_bytes", octet_length(entry_text) + _ENTRY_BYTES * (1 + size("item_ids"))
        )
    )


def _hash_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Compute the ``hash`` of every document window, for each window length in the benchmark."""
    rows = docs.select(document_key(docs).alias("document"), "text")
    hashes = [_window_hash(length) for length in lengths]
    hash_col = explode_outer(array(*hashes)) if len(hashes) > 1 else hashes[0]
    windows = _explode_windows(rows, min(lengths), max(lengths))
    return windows.withColumn("hash", hash_col).drop("word_hashes")


def _find_verified_hits(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the verified hits, plus each document's first window to preserve its word count."""
    start = col("n_before") + col("start")
    length = col("length")
    joined = probes.join(broadcast(windows), "hash", "left")
    is_match = _window_text(length) == col("window")
    hit = struct(start.alias("first"), (start + length - 1).alias("last"))
    return joined.filter(length.isNotNull() | (start == 0)).select(
        "document",
        "n_words",
        when(is_match, hit).alias("hit"),
        when(is_match, col("item_ids")).alias("item_ids"),
    )


def _to_spans(indices: Column) -> Column:
    """Merge sorted word indices into half-open ranges."""
    run_starts = F.filter(indices, lambda x, i: ~get(indices, i - 1).eqNullSafe(x - 1))
    run_ends = F.filter(indices, lambda x, i: ~get(indices, i + 1).eqNullSafe(x + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("stop")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def words_outside_spans(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        return flatten(
            zip_with(starts, stops, lambda a, b: F.slice(words, a + 1, b - a))
        )

    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    # Binding the words to a lambda argument splits the text once instead of once per span.
    return concat_ws(
        "", leading_separators, transform(array(words), words_outside_spans)[0]
    )
