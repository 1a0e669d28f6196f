"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

If two fingerprints within Hamming distance d are split into m segments, at least one segment differs
in at most d // m bits (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing", 2012). Each fingerprint is therefore indexed in one bucket per segment. Each bucket probes
those in its Hamming ball, and candidates are verified on all 64 bits. There are no false negatives.

Fingerprints are deduplicated before indexing. Oversized buckets are split into cells that tasks
compare pairwise, and each task emits only enough edges to preserve connectivity.

Tables with one row per fingerprint use sort-merge joins. Spark would otherwise broadcast them based
on their size on disk, although they are many times larger in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from repolink.errors import InvalidSetting
from repolink.llm.documents import document_key, map_texts, chunk_text
from repolink.operators.components import label_components
from repolink.scaling import (
    materialize,
    materialize_counted,
    ship_package,
    skew_join,
    sparse_anti_join,
    sparse_semi_join,
)

_BITS = 64
_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity criteria and index tuning for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        segments: 2, 4 or 8. More segments mean smaller Hamming balls but larger buckets. The ideal
            segment width is about log2 of the number of texts. Does not affect the result.
        cell_size: Approximate number of fingerprints per cell. Does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    cell_size: int = 1000

    def __post_init__(self):
        if self.segments not in (2, 4, 8):
            raise InvalidSetting("a fingerprint has 2, 4 or 8 segments")
        if self.shingle_words < 1 or self.cell_size < 1 or self.max_distance < 0:
            raise InvalidSetting(
                "sizes must be positive, and the distance not negative"
            )


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. A text shorter than one shingle forms a single shingle; one with no words yields 0.
    """
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id``.

    The component id is the lowest id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint 0, which matches like any other. Duplicate rows are kept.
    """
    grouped = _with_canonical_document(_compute_fingerprints(docs, settings), settings)
    return grouped.select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the lowest id in each connected component, unchanged.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept. Only rows that a fixed-size hash filter flags as possible duplicates are
    shuffled with their text.
    """
    grouped = _with_canonical_document(_compute_fingerprints(docs, settings), settings)
    is_kept = col("stays")
    is_canonical = (col("document") == col("keeper")).alias("stays")
    duplicates = (
        grouped.groupBy("document", is_canonical)
        .count()
        .filter(~is_kept | (col("count") > 1))
    )
    duplicates, n_repeated = materialize_counted(duplicates, "duplicates", is_kept)

    rows = docs.select(struct("*").alias("row"), document_key(docs).alias("document"))
    deduplicated = sparse_anti_join(rows, duplicates, "document")
    if n_repeated:
        repeated = sparse_semi_join(rows, duplicates.filter(is_kept), "document")
        deduplicated = deduplicated.unionByName(repeated.dropDuplicates(["document"]))
    return deduplicated.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (a, b) that span each component of matching, distinct ``fingerprint`` values."""
    spark = fingerprints.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = materialize(_build_cell_index(fingerprints, settings), "cells")
    left_cells = cells.select(
        col("cell").alias("own_cell"), col("members").alias("own_members")
    )
    # Comparison is CPU-bound, so set the partition count explicitly to stop AQE from coalescing.
    cell_pairs = skew_join(
        _candidate_cell_pairs(cells, settings), left_cells.hint("merge"), "own_cell"
    )
    right_cells = cells.select("cell", "members").hint("merge")
    cell_pairs = cell_pairs.repartition(n_partitions, "cell").join(right_cells, "cell")

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = [
                _spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), settings
                )
                for left, right in zip(batch["own_members"], batch["members"])
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    ship_package(spark)
    edges = cell_pairs.select("own_members", "members").mapInArrow(
        verify_pairs, "a bigint, b bigint"
    )
    return edges.distinct()


def _iter_shingles(text: str, size: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of each text chunk, including those that span chunk boundaries."""
    words, n_words = [], 0
    for chunk in chunk_text(text):
        new_words = chunk.encode().lower().split()
        words, n_words = words[
            max(0, len(words) - size + 1) :
        ] + new_words, n_words + len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < n_words < size:
        yield iter([b" ".join(words)])


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    ship_package(docs.sparkSession)
    fingerprint_col = map_texts(
        lambda text: fingerprint(text, settings.shingle_words), pa.int64()
    )
    rows = docs.select(
        document_key(docs).alias("document"), fingerprint_col.alias("fingerprint")
    )
    return materialize(rows, "fingerprints")


def _with_canonical_document(rows: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Add ``keeper``, the lowest ``document`` key in each row's component, with null ids last."""
    sort_key = struct(isnull("document.doc_id").alias("is_last"), "document")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), "distinct"
    )
    labels = label_components(
        materialize(build_fingerprint_edges(distinct, settings), "links")
    )
    labels = labels.withColumnRenamed("node", "fingerprint").hint("merge")
    labelled = distinct.join(labels, "fingerprint", "left")
    component_label = coalesce("label", "fingerprint")
    labelled = materialize(labelled.withColumn("label", component_label), "labels")
    canonical_docs = labelled.groupBy("label").agg(
        F.min("first")["document"].alias("keeper")
    )
    canonical_lookup = skew_join(
        labelled, canonical_docs.hint("merge"), "label"
    ).select("fingerprint", "keeper")
    return skew_join(rows, canonical_lookup.hint("merge"), "fingerprint")


def _build_cell_index(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Index fingerprints by ``bucket`` (segment number and value), hash-partitioned into cells."""
    width = _BITS // settings.segments
    buckets = [
        shiftright("fingerprint", segment * width).bitwiseAND(2**width - 1)
        + (segment << width)
        for segment in range(settings.segments)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    n_parts = ceil(count("*") / settings.cell_size).alias("n_parts")
    oversized_buckets = (
        entries.groupBy("bucket").agg(n_parts).filter(col("n_parts") > 1)
    )
    part = pmod(xxhash64("fingerprint"), coalesce("n_parts", lit(1))).alias("part")
    is_singleton = (count("*") == 1) & (count("n_parts") == 0)
    return (
        skew_join(entries, oversized_buckets, "bucket", "left")
        .groupBy("bucket", part)
        .agg(
            collect_list("fingerprint").alias("members"), is_singleton.alias("is_alone")
        )
        .select("bucket", struct("bucket", "part").alias("cell"), "members", "is_alone")
    )


def _candidate_cell_pairs(cells: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Pair each ``own_cell`` with every lower or equal ``cell`` in its Hamming ball."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(settings.max_distance // settings.segments + 1)
        for bits in combinations(range(_BITS // settings.segments), n_bits)
    ]
    # Probes far outnumber matches, so they carry only what is needed to recover the source cell.
    flipped_bucket = col("bucket").bitwiseXOR(lit(flip_masks)[col("flip")])
    first_flip = when(col("is_alone"), 1).otherwise(0)
    flip_index = explode(
        F.slice(lit([*range(len(flip_masks))]), first_flip + 1, len(flip_masks))
    ).alias("flip")
    probes = (
        cells.select("bucket", "cell.part", flip_index)
        .filter(flipped_bucket <= col("bucket"))
        .withColumn("bucket", flipped_bucket)
    )
    source_cell = struct(flipped_bucket.alias("bucket"), "part").alias("own_cell")
    target_cell = col("cell")
    # Spark estimates the exploded probes to be no larger than the cells and would broadcast them.
    matches = probes.join(
        cells.select("bucket", "cell").hint("merge"), "bucket"
    ).select(source_cell, target_cell)
    return matches.filter(target_cell <= col("own_cell"))


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, settings: SimHashSettings
) -> np.ndarray:
    """Compare two cells and link each fingerprint to its component's minimum using union-find."""
    is_match = (
        np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        <= settings.max_distance
    )
    rows, columns = np.nonzero(is_match)
    if not len(rows):
        return np.empty((2, 0), np.int64)
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = np.stack([node_indices[rows], node_indices[len(left) + columns]])
    parent = np.arange(len(nodes))
    while np.any((roots := parent[endpoints])[0] != roots[1]):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while np.any(parent[parent] != parent):
            parent = parent[parent]
    return np.stack([nodes[parent], nodes])[:, nodes[parent] != nodes]
