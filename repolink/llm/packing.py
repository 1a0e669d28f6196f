"""Pack documents into training sequences of several lengths and group them into balanced steps.

Implements hierarchical balance packing (Yao et al., 2025). Each document piece is assigned to the
tier with the smallest context window that fits it. Tiers are packed from longest to shortest, and
remaining space is filled from the shorter tiers. Each training step then takes sequences of similar
attention cost from a single tier, which avoids straggler devices.

Tokens are packed in the task that reads them, using a bounded buffer. Only each task's final,
partially filled sequence is shuffled, and steps are assigned from one metadata row per sequence.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    size,
    substr,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from repolink.errors import InvalidInput, InvalidSetting
from repolink.llm.documents import (
    sizes_to_offsets,
    broadcast_per_worker,
    sanitized_text,
    slice_batches_by_bytes,
)
from repolink.llm.token_files import cached_tokenizer
from repolink.scaling import materialize, ship_package, with_position

_ID_BYTES = 4
_PLACEMENT_FIELDS = dict.fromkeys(
    ["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64()
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "window": pa.int32(),
        "n_tokens": pa.int32(),
        "cost": pa.int64(),
        "pieces": pa.list_(pa.struct(_PLACEMENT_FIELDS)),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class TierSettings:
    """Size settings for packed sequences and training steps.

    Attributes:
        windows: Context window sizes in tokens, in ascending order.
        devices: Number of devices per step. Each device's token budget equals the longest window.
        pool_tokens: Approximate number of tokens a task buffers before packing. A larger buffer
            offers more pieces that fit a gap without splitting, so fewer documents are split.
    """

    windows: tuple[int, ...] = (256, 512, 1024)
    devices: int = 8
    pool_tokens: int = 1 << 23

    def __post_init__(self):
        if not self.windows or any(
            low >= high for low, high in pairwise((0, *self.windows))
        ):
            raise InvalidSetting("windows must be positive and ascending")
        if self.devices < 1 or self.pool_tokens < self.windows[-1]:
            raise InvalidSetting(
                "a step needs a device, and a pool must hold the longest window"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "Piece":
        return Piece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:stop]
        )


_PieceReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Piece]]


def pack_documents(
    docs: DataFrame, tokenizer: bytes, end_id: int, tiers: TierSettings = TierSettings()
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the tokens into materialized sequences.

    Every token ends up in exactly one sequence. A null or empty text yields only the end id, and a
    text that exceeds the longest window is split into full windows plus a remainder. Tokenizing a
    text needs about ten times its size in memory. Null document ids are allowed, and duplicate rows
    are all packed. Which pieces share a sequence depends on the input partitioning; pieces of equal
    length are taken in last-in, first-out order.

    Returns:
        One row per sequence, with a non-consecutive ``sequence_id``; the tier's ``window``;
        ``n_tokens``, which is below the window for at most one sequence per partition of
        leftovers; the attention ``cost``, which is the sum of the squared piece lengths; the
        ``pieces`` (doc_id, start, length, doc_tokens, offset); and the unpadded ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    if not 0 <= end_id < 2**32:
        raise InvalidSetting("the end id has 32 bits")
    get_encoder = broadcast_per_worker(docs.sparkSession, cached_tokenizer, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_batches_by_bytes(batches):
            ids, offsets = get_encoder().encode(
                batch["text"].cast(pa.binary()).to_pylist()
            )
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            yield from _documents_to_pieces(
                batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
            )

    return _pack(
        docs.select(col("doc_id").cast("bigint"), sanitized_text()),
        tokenize_batches,
        tiers,
    )


def pack_ids(docs: DataFrame, tiers: TierSettings = TierSettings()) -> DataFrame:
    """Pack pre-tokenized rows with an integer array column ``ids``, like ``pack_documents``.

    No end id is appended, so a null or empty array yields no piece. Arrays are never truncated, and
    duplicate rows are all packed. A token id that is null, negative or over 32 bits fails the job.
    """

    def read_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            if (ids >> 32).any():
                raise InvalidInput("a token id is null, negative or beyond 32 bits")
            offsets = sizes_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield from _documents_to_pieces(batch["doc_id"], ids.astype("<u4"), offsets)

    ship_package(docs.sparkSession)
    input_df = docs.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return _pack(input_df, read_token_ids, tiers)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its sequence_id, placement fields and slice of ``ids``."""

    def with_ids(piece):
        piece_ids = substr(
            "ids", _ID_BYTES * piece["offset"] + 1, _ID_BYTES * piece["length"]
        )
        return piece.withField("ids", piece_ids)

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))


def balance_steps(
    sequences: DataFrame, tiers: TierSettings = TierSettings()
) -> DataFrame:
    """Assign each sequence_id a ``step`` within its ``window`` and a ``device``.

    Sequences are ranked by cost within each tier, with ties broken by hash to mix the corpus.
    Consecutive sequences form a step and are assigned to devices in snake order. Only a tier's last
    step may be incomplete. Cost decreases from step to step, so ``build_epoch_batches`` randomizes
    the step order.
    """
    sort_keys = [desc("cost"), xxhash64("sequence_id"), "sequence_id"]
    ranked_df = with_position(
        sequences.select("sequence_id", "window", "cost"), ["window"], sort_keys
    )
    step_size = tiers.devices * floor(tiers.windows[-1] / col("window"))
    snake_index = col("position") % step_size % (2 * tiers.devices)
    return ranked_df.select(
        "sequence_id",
        "window",
        floor(col("position") / step_size).alias("step"),
        least(snake_index, 2 * tiers.devices - 1 - snake_index)
        .cast("int")
        .alias("device"),
    )


def summarize_tier_usage(
    sequences: DataFrame, tiers: TierSettings = TierSettings()
) -> DataFrame:
    """Summarize padding, document splits and idle time per ``window``, to compare tier settings.

    Returns:
        One row per window in use, with ``n_steps``, ``n_sequences``, ``n_tokens`` and
        ``n_padding``; ``n_cuts``, the number of pieces that start mid-document; and ``idle_share``,
        the fraction of device attention time spent waiting for the slowest device in each step.
        The ``ids`` column is not read.
    """
    n_cuts = size(F.filter(col("pieces.start"), lambda start: start > 0))
    metrics = {
        "n_sequences": lit(1),
        "n_tokens": col("n_tokens"),
        "n_padding": col("window") - col("n_tokens"),
        "n_cuts": n_cuts,
        "cost": col("cost"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in metrics]
    metrics_df = sequences.withColumns(metrics).select("sequence_id", *metrics)
    assigned_df = metrics_df.join(balance_steps(sequences, tiers), "sequence_id")
    per_device_df = assigned_df.groupBy("window", "step", "device").agg(*sum_exprs)
    per_step_df = per_device_df.groupBy("window", "step").agg(
        *sum_exprs, F.max("cost").alias("slowest")
    )
    idle_share = (1 - F.sum("cost") / F.sum("slowest") / tiers.devices).alias(
        "idle_share"
    )
    per_tier_df = per_step_df.groupBy("window").agg(
        count("*").alias("n_steps"), *sum_exprs, idle_share
    )
    return per_tier_df.drop("cost")


def build_epoch_batches(
    sequences: DataFrame,
    pad_id: int,
    tiers: TierSettings = TierSettings(),
    seed: int = 0,
) -> DataFrame:
    """Build one epoch's padded device batches, with one row per sequence.

    Steps from all tiers are interleaved in a random order determined only by the seed, so training
    sees both long and short windows throughout. Use a different seed for each epoch. An empty input
    produces an empty result.

    Returns:
        ``turn``, the step's consecutive zero-based position in the epoch; the ``device``,
        ``sequence_id`` and ``window``; the ``ids``, padded to the window; and ``bounds``, the piece
        boundaries that attention must not cross. Padding starts at the last boundary.
    """
    if not 0 <= pad_id < 2**32:
        raise InvalidSetting("the padding id has 32 bits")
    steps_df = materialize(balance_steps(sequences, tiers), "steps")
    step_keys = ["window", "step"]
    step_hash = xxhash64(lit(seed), *step_keys)
    step_order_df = with_position(
        steps_df.select(step_keys).distinct(), [], [step_hash, *step_keys]
    )
    schedule_df = steps_df.join(
        step_order_df.withColumnRenamed("position", "turn"), step_keys
    ).drop(*step_keys)
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.join(schedule_df, "sequence_id").select(
        *("turn", "device", "sequence_id", "window"),
        rpad("ids", _ID_BYTES * col("window"), padding).alias("ids"),
        array_append(col("pieces.offset"), col("n_tokens").cast("bigint")).alias(
            "bounds"
        ),
    )


def pack_stream(
    documents: Iterable[Piece], tiers: TierSettings
) -> Iterator[list[Piece]]:
    """Yield the pieces of each packed sequence. Only the last sequence may be partially filled."""
    buffer = _PackingBuffer(tiers.windows)
    n_tokens = 0
    max_window = tiers.windows[-1]
    for document in documents:
        for start in range(0, len(document.ids), max_window):
            buffer.route(document.part(start, start + max_window))
        n_tokens += len(document.ids)
        if n_tokens >= tiers.pool_tokens:
            *full_sequences, last_sequence = buffer.pack()
            yield from full_sequences
            n_tokens = 0
            for piece in last_sequence:
                buffer.route(piece)
    yield from buffer.pack()


class _TierQueue:
    """Pending pieces for one window size, bucketed by length."""

    def __init__(self, window: int):
        self.window = window
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if len(piece.ids) not in self._pieces:
            insort(self.lengths, len(piece.ids))
        self._pieces.setdefault(len(piece.ids), []).append(piece)

    def take(self, max_length: int) -> Piece | None:
        """Pop the longest piece of at most ``max_length`` tokens, or return None if none fits."""
        index = bisect_right(self.lengths, max_length) - 1
        if index < 0:
            return None
        bucket = self._pieces[self.lengths[index]]
        if len(bucket) == 1:
            del self._pieces[self.lengths.pop(index)]
        return bucket.pop()


class _PackingBuffer:
    def __init__(self, windows: Sequence[int]):
        self._windows = windows
        self._tiers = [_TierQueue(window) for window in windows]

    def route(self, piece: Piece) -> None:
        self._tiers[bisect_left(self._windows, len(piece.ids))].add(piece)

    def pack(self) -> Iterator[list[Piece]]:
        for tier in reversed(self._tiers):
            while tier.lengths:
                yield self._fill(tier.window)

    def _fill(self, capacity: int) -> list[Piece]:
        """Greedily fill a window with whole pieces, longest first, from its own tier downward.

        If no piece fits the remaining space, it is filled with the tail of the shortest piece. That
        piece's remainder is then the shortest, so splitting one document can fill many gaps.
        """
        sequence = []
        for tier in reversed(self._tiers):
            while piece := tier.take(capacity):
                sequence.append(piece)
                capacity -= len(piece.ids)
        shortest_tier = next((tier for tier in self._tiers if tier.lengths), None)
        if capacity and shortest_tier:
            filler = shortest_tier.take(shortest_tier.lengths[0])
            self.route(filler.part(0, len(filler.ids) - capacity))
            sequence.append(filler.part(len(filler.ids) - capacity))
        return sequence


def _documents_to_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> Iterator[Piece]:
    for doc_id, (start, stop) in zip(doc_ids.to_pylist(), pairwise(offsets.tolist())):
        yield Piece(doc_id, 0, stop - start, ids[start:stop])


def _pack(
    docs: DataFrame, read_documents: _PieceReader, tiers: TierSettings
) -> DataFrame:
    def deserialize_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for row in batch.to_pylist():
                yield Piece(**row | {"ids": np.frombuffer(row["ids"], "<u4")})

    def pack_partitions(
        df: DataFrame, read_pieces: _PieceReader, pass_index: int
    ) -> DataFrame:
        sequences = df.mapInArrow(
            lambda batches: _to_batches(
                pack_stream(read_pieces(batches), tiers), tiers.windows
            ),
            from_arrow_schema(_SEQUENCE_SCHEMA),
        )
        # Materialize the sequence ids before they are used, so they stay stable on executor loss.
        sequence_id = (2 * monotonically_increasing_id() + pass_index).alias(
            "sequence_id"
        )
        return materialize(sequences.select(sequence_id, "*"), "sequences")

    first_pass_df = pack_partitions(docs, read_documents, 0)
    is_full = col("n_tokens") == col("window")
    n_leftover_tokens = (
        first_pass_df.where(~is_full).agg(F.sum("n_tokens")).first()[0] or 1
    )
    leftover_df = explode_pieces(first_pass_df.where(~is_full))
    repartitioned_df = leftover_df.repartition(
        math.ceil(n_leftover_tokens / tiers.pool_tokens), "sequence_id"
    )
    return first_pass_df.where(is_full).union(
        pack_partitions(repartitioned_df.select(*Piece._fields), deserialize_pieces, 1)
    )


def _to_batches(
    sequences: Iterator[list[Piece]], windows: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def to_row(pieces: list[Piece]) -> dict:
        lengths = [len(piece.ids) for piece in pieces]
        *offsets, n_tokens = accumulate(lengths, initial=0)
        return {
            "window": windows[bisect_left(windows, n_tokens)],
            "n_tokens": n_tokens,
            "cost": math.sumprod(lengths, lengths),
            "pieces": [
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
                for piece, offset in zip(pieces, offsets)
            ],
            "ids": b"".join(piece.ids for piece in pieces),
        }

    for rows in batched(map(to_row, sequences), math.ceil(2**20 / windows[-1])):
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
