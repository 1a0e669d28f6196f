"""SentencePiece encoding with byte offsets into the original text, and decoding.

Texts are normalized here so that their alignment with the source can be recorded. SentencePiece then
only tokenizes the normalized text, and the piece lengths are mapped through the alignment to source
byte spans. The ids exactly match SentencePiece's ids for the original text. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from repolink.errors import InvalidSetting
from repolink.llm.documents import (
    sizes_to_offsets,
    broadcast_per_worker,
    sanitized_text,
    slice_batches_by_bytes,
)
from repolink.llm.normalizer import AlignedText, Normalizer
from repolink.llm.piece_model import BYTE, PieceModel
from repolink.llm.word_cache import WordCache

# Cache size per Python worker. A larger cache doesn't speed up this codec.
_CACHE_BYTES = 24 << 20


class Encoding(NamedTuple):
    """A text's token ``ids`` and offsets. Piece i covers the UTF-8 bytes ``[begins[i], ends[i])``."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class PieceCodec:
    """Encoder and decoder built from the contents of a SentencePiece ``.model`` file."""

    def __init__(self, model: bytes, add_end_id: bool = True):
        self._library = SentencePieceProcessor(model_proto=model)
        if add_end_id and self._library.eos_id() < 0:
            raise InvalidSetting("the model has no end id")
        self._end_ids = np.array([self._library.eos_id()] * add_end_id, np.int32)

        parsed_model = PieceModel(model)
        self._normalize = Normalizer(parsed_model)
        self._splitter = SentencePieceProcessor(
            model_proto=parsed_model.for_normalized_text()
        )
        self._widths = np.array(
            [1 if kind == BYTE else len(text) for text, kind in parsed_model.pieces]
        )
        is_splittable = _find_splittable_pairs(parsed_model)
        self._cache = WordCache(
            lambda words: self._splitter.encode(words, num_threads=1),
            lambda data: is_splittable[_byte_pairs(data)],
            self._widths,
            _CACHE_BYTES,
        )

    def encode(self, sources: Sequence[bytes]) -> Iterator[Encoding]:
        """Yield the token ids and byte spans of each text, which must be valid UTF-8."""
        aligned_texts = list(map(self._normalize, sources))
        all_ids, offsets = self._cache.encode([text for text, _ in aligned_texts])
        for source, normalized, ids in zip(
            sources, aligned_texts, np.split(all_ids, offsets[1:-1])
        ):
            source_offsets = normalized.origins[
                sizes_to_offsets(self._piece_widths(normalized, ids))
            ]
            eos_offset = np.full_like(self._end_ids, len(source))
            yield Encoding(
                np.concatenate([ids.view(np.int32), self._end_ids]),
                np.concatenate([source_offsets[:-1], eos_offset]),
                np.concatenate([source_offsets[1:], eos_offset]),
            )

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode token ids to text, or return None if any id is out of vocabulary."""
        if not np.all((ids >= 0) & (ids < len(self._widths))):
            return None
        return self._library.decode(ids.tolist()) if len(ids) else ""

    def _piece_widths(self, normalized: AlignedText, ids: np.ndarray) -> Sequence[int]:
        if self._splitter.unk_id() not in ids:
            return self._widths[ids]
        # An unknown token's width is that of the text it replaces, so it can't be looked up by id.
        return [
            len(piece.encode())
            for piece in self._splitter.encode(normalized.text, out_type=str)
        ]


def encode_pieces(
    docs: DataFrame, model: bytes, add_end_id: bool = True, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row, returning its ``doc_id``, ``ids``, and byte offsets ``begins`` and ``ends``.

    When one character maps to several pieces, the last piece gets its span and the others get empty
    spans. The end id has an empty span at the end of the text, and is the only token for a null or
    empty text. Invalid UTF-8 is replaced with U+FFFD, and offsets refer to the sanitized text.
    Duplicate rows are preserved. Each text is encoded whole, using about 35 times its size in memory.

    Args:
        model: The contents of a SentencePiece ``.model`` file.
        decode_again: Whether to add the ``decoded`` column from ``decode_pieces`` in the same pass.
    """
    get_codec = broadcast_per_worker(docs.sparkSession, PieceCodec, model, add_end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, n_bytes=1 << 20):
            encodings = list(
                get_codec().encode(batch["text"].cast(pa.binary()).to_pylist())
            )
            columns = dict(zip(Encoding._fields, map(pa.array, zip(*encodings))))
            if decode_again:
                columns["decoded"] = [
                    get_codec().decode(encoding.ids) for encoding in encodings
                ]
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id bigint, ids array<int>, begins array<int>, ends array<int>"
    input_df = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    return input_df.mapInArrow(encode, schema + ", decoded string" * decode_again)


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, omitting control tokens like the end id.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    get_codec = broadcast_per_worker(df.sparkSession, PieceCodec, model, False)

    def decode_ids(ids: pa.Array | None) -> str | None:
        return (
            None
            if ids is None or ids.null_count
            else get_codec().decode(ids.to_numpy())
        )

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [decode_ids(ids.values if ids.is_valid else None) for ids in id_lists],
            "string",
        )

    return df.withColumn("decoded", decode("ids"))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _find_splittable_pairs(model: PieceModel) -> np.ndarray:
    """Return a mask of the byte pairs where a text can be split without changing its tokenization.

    BPE merges only produce vocabulary pieces, so two characters can't be merged if their boundary
    bytes are never adjacent in any piece. Unigram scores and runs of unknown characters do cross
    such boundaries, so texts are only split for BPE models with byte fallback.
    """
    if not (model.is_bpe and model.byte_fallback):
        return np.zeros(1 << 16, bool)
    is_splittable = (np.arange(1 << 16) & 0xC0) != 0x80
    # 0xFF is a safe separator: it never occurs in UTF-8, so the pairs it forms are never looked up.
    vocab_bytes = b"\xff".join(piece.spelling for piece in model.pieces)
    is_splittable[_byte_pairs(np.frombuffer(vocab_bytes, np.uint8))] = False
    return is_splittable
