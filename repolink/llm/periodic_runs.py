"""Detect and collapse periodic repetition in text, such as the output of a looping language model.

A *run* is a maximal span of words with smallest period q and length at least ``min_repeats * q``.
Each of its words occurs at least ``min_repeats`` times within it, so a word that occurs less often
in a segment cannot be part of a run and is used as a split point. Splitting makes more words rare,
and a few rounds prune almost all ordinary prose. Only segments that stop shrinking are compared
with themselves at every lag.

Words are split on ASCII whitespace and matched exactly. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_schema

from repolink.errors import InvalidSetting
from repolink.llm.documents import (
    sizes_to_offsets,
    sanitized_text,
    chunk_ranges_by_size,
    slice_batches_by_bytes,
)
from repolink.scaling import ship_package

_RUN_TYPE = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_REPORT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "collapsed": pa.string(),
    }
)
# Adversarial input may shrink by only one word per round. Segments still shrinking at this limit
# are scanned without further splitting, which finds the same runs.
_MAX_SPLIT_ROUNDS = 64
_BLOCKS_PER_BATCH = 1 << 18
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRule:
    """Thresholds that a repeated span must meet to count as a run.

    Attributes:
        min_repeats: Minimum number of full periods.
        min_words: Minimum length in words.
    """

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self):
        if self.min_repeats < 3 or self.min_words < 1:
            raise InvalidSetting("a run has at least three repeats and one word")

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)


def find_periodic_runs(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Find the periodic runs in the full text of each row.

    A null or empty text has no words and collapses to the empty string. Null ids and duplicate rows
    are preserved. A text of n words takes about O(n log n) time regardless of how periodic it is,
    and about 130 bytes of memory per word.

    Returns:
        The ``doc_id``; ``n_words``; all ``runs`` (start, length, period), measured in words and
        sorted by start and then period, which may nest and overlap; and the ``collapsed`` text,
        which omits everything after the first period of each run and joins the remaining words
        with single spaces.
    """

    def analyse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, 1 << 20):
            yield pa.record_batch(
                [batch["doc_id"], *_analyse_texts(batch["text"], rule)], _REPORT_SCHEMA
            )

    ship_package(docs.sparkSession)
    input_df = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    return input_df.mapInArrow(analyse_batches, from_arrow_schema(_REPORT_SCHEMA))


def collapse_periodic_runs(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Collapse each run in ``text`` to its first period, preserving the original formatting.

    Each dropped word is removed along with its preceding whitespace. Texts without runs, including
    null and empty ones, stay byte-identical; in all others, invalid UTF-8 becomes U+FFFD. Other
    columns and duplicate rows are preserved. Time and memory use match ``find_periodic_runs``.
    """

    @arrow_udf("string")
    def collapse_texts(texts: pa.Array) -> pa.Array:
        collapsed = [
            _remove_repeats(text.as_buffer(), runs) if runs else None
            for batch in slice_batches_by_bytes(
                [pa.record_batch({"text": texts})], 1 << 20
            )
            for text, runs in zip(
                batch["text"], _analyse_texts(batch["text"], rule)[1].to_pylist()
            )
        ]
        return pa.array(collapsed, pa.string())

    ship_package(docs.sparkSession)
    return docs.withColumn("text", coalesce(collapse_texts(sanitized_text()), "text"))


def drop_repetitive(
    docs: DataFrame, max_fraction: float, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Drop rows where collapsing runs would remove more than ``max_fraction`` of the words.

    All columns are preserved, and null or wordless texts are kept. Identical texts get the same
    result, and long texts are evaluated in full.
    """
    if not 0 <= max_fraction <= 1:
        raise InvalidSetting("the share lies between 0 and 1")

    @arrow_udf("boolean")
    def is_within_threshold(texts: pa.Array) -> pa.Array:
        keep_mask = []
        for batch in slice_batches_by_bytes(
            [pa.record_batch({"text": texts})], 1 << 20
        ):
            n_words, _, collapsed = _analyse_texts(batch["text"], rule)
            n_words = n_words.to_numpy()
            n_kept = pc.count_substring(collapsed, " ").to_numpy() + 1
            keep_mask += (
                (n_words - n_kept) / np.maximum(n_words, 1) <= max_fraction
            ).tolist()
        return pa.array(keep_mask, pa.bool_())

    ship_package(docs.sparkSession)
    return docs.where(is_within_threshold(sanitized_text()))


def find_candidate_segments(
    word_ids: np.ndarray, text_indices: np.ndarray, rule: RepetitionRule
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for each segment whose words are all frequent enough to form a run.

    ``word_ids`` holds the dictionary-encoded words of several texts, concatenated. Each round splits
    the segments of all texts at once.
    """
    positions = np.arange(len(word_ids))
    segment_ids = text_indices
    for rounds_left in reversed(range(_MAX_SPLIT_ROUNDS)):
        if not len(positions):
            return
        segment_word_ids = (
            pa.array(segment_ids << 32 | word_ids[positions])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_rare = np.bincount(segment_word_ids)[segment_word_ids] < rule.min_repeats
        is_split = np.zeros(segment_ids[-1] + 1, bool)
        is_split[segment_ids[is_rare]] = rounds_left > 0

        offsets = np.searchsorted(segment_ids, np.arange(len(is_split) + 1))
        for candidate_id in np.flatnonzero(
            ~is_split & (np.diff(offsets) >= rule.shortest(1))
        ):
            yield int(positions[offsets[candidate_id]]), int(
                positions[offsets[candidate_id + 1] - 1]
            ) + 1

        keep_mask = is_split[segment_ids] & ~is_rare
        positions = positions[keep_mask]
        segment_ids = segment_ids[keep_mask]
        subsegment_ids = np.cumsum(np.diff(positions + segment_ids, prepend=-2) > 1)
        is_long_enough = np.bincount(subsegment_ids)[subsegment_ids] >= rule.shortest(1)
        positions = positions[is_long_enough]
        segment_ids = subsegment_ids[is_long_enough]


def scan_lags(
    word_ids: np.ndarray, rule: RepetitionRule
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, period) for each run in a segment, in ascending order of period.

    Spans contained in a run with a shorter period are skipped, since they only match that same run
    at a multiple of its period.
    """
    covered_until = np.zeros(len(word_ids), np.int64)
    for lag, range_start, range_stop in _find_candidate_ranges(
        word_ids, len(word_ids) // rule.min_repeats
    ):
        if covered_until[range_start] >= range_stop or range_stop - range_start + 2 * (
            lag - 1
        ) < rule.shortest(lag):
            continue
        low = max(0, range_start - lag)
        high = min(len(word_ids), range_stop + lag)
        matches = word_ids[low : high - lag] == word_ids[low + lag : high]
        edges = low + np.flatnonzero(np.diff(matches, prepend=False, append=False))
        for start, end in (edges.reshape(-1, 2) + (0, lag)).tolist():
            if end - start >= rule.shortest(lag) and covered_until[start] < end:
                np.maximum(covered_until[start:end], end, out=covered_until[start:end])
                yield start, end - start, lag


def _find_candidate_ranges(
    word_ids: np.ndarray, max_lag: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (lag, start, stop) for each range of adjacent lag-sized blocks with equal hashes.

    A run contains at least two such blocks and extends less than one block beyond them. Prefix sums
    give each block's polynomial hash in constant time, so each lag costs O(n / lag). A hash
    collision only adds a candidate to verify.
    """
    powers = np.cumprod(np.full(len(word_ids), _HASH_BASE))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(word_ids.astype(np.uint64) * powers)
    )
    all_lags = np.arange(1, max_lag + 1)
    n_pairs = len(word_ids) // all_lags - 1
    for low, high in chunk_ranges_by_size(n_pairs, _BLOCKS_PER_BATCH):
        counts = n_pairs[low:high]
        lags = np.repeat(all_lags[low:high], counts)
        starts = (
            np.arange(len(lags)) - np.repeat(sizes_to_offsets(counts)[:-1], counts)
        ) * lags
        start_sums = prefix_sums[starts]
        mid_sums = prefix_sums[starts + lags]
        end_sums = prefix_sums[starts + 2 * lags]
        is_match = (mid_sums - start_sums) * powers[lags - 1] == end_sums - mid_sums
        is_continued = is_match[:-1] & is_match[1:] & (starts[1:] > 0)
        is_first = is_match & ~np.append(False, is_continued)
        is_last = is_match & ~np.append(is_continued, False)
        stops = starts[is_last] + 2 * lags[is_last]
        yield from zip(
            lags[is_first].tolist(), starts[is_first].tolist(), stops.tolist()
        )


def _analyse_texts(
    texts: pa.Array, rule: RepetitionRule
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the word count, runs and collapsed form of each text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word)
    text_indices = word_lists.value_parent_indices().filter(is_word).to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy()
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    sorted_runs = sorted(
        (segment_start + start, period, length)
        for segment_start, segment_stop in find_candidate_segments(
            word_ids, text_indices, rule
        )
        for start, length, period in scan_lags(
            word_ids[segment_start:segment_stop], rule
        )
    )
    runs = [[] for _ in range(len(texts))]
    keep_mask = np.ones(len(word_ids), bool)
    for start, period, length in sorted_runs:
        text_index = text_indices[start]
        runs[text_index].append((start - offsets[text_index], length, period))
        keep_mask[start + period : start + length] = False
    kept_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    return (
        pa.array(np.diff(offsets)),
        pa.array(runs, pa.list_(_RUN_TYPE)),
        pc.binary_join(kept_words, " "),
    )


def _remove_repeats(text: pa.Buffer, runs: list[dict]) -> bytes:
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_ends = np.flatnonzero(in_word & np.diff(in_word, append=False)) + 1
    keep_mask = np.ones(len(data), bool)
    for run in runs:
        ends = word_ends[run["start"] :]
        keep_mask[ends[run["period"] - 1] : ends[run["length"] - 1]] = False
    return data[keep_mask].tobytes()
