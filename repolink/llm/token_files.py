"""Tokenize documents into one ordered stream of token ids, stored in compressed, indexed files.

Documents are range-partitioned by id, and each task writes its own files (see ``token_format``).
The manifest records each file's offset in the stream, so only the file sizes need to be gathered
into a single partition.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from repolink.errors import InvalidSetting
from repolink.llm import file_sets
from repolink.llm.documents import (
    broadcast_per_worker,
    sanitized_text,
    slice_batches_by_bytes,
)
from repolink.llm.token_format import TokenReader, TokenWriter
from repolink.llm.word_cache import WordCache
from repolink.scaling import materialize

_WRITTEN_FILES_SCHEMA = (
    "name string, task bigint, number bigint, n_documents bigint, n_tokens bigint"
)
# Latin, Greek and Cyrillic letters, which are classified the same in all Unicode versions in use.
_TWO_BYTE_LETTERS = np.reshape(
    [n < 0x530 and chr(n).isalpha() for n in range(0x800)], (32, 64)
)


def cached_tokenizer(definition: bytes) -> WordCache:
    """Load a ``tokenizer.json`` with word caching, and no special tokens, padding or truncation.

    Texts are split at the byte-level pre-tokenizer's word boundaries, except inside added tokens.
    Any other kind of tokenizer encodes each text without splitting it.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_patterns = [
        re.compile(re.escape(token["content"].encode()))
        for token in config["added_tokens"]
    ]
    can_split_words = _is_plain_byte_level(config)

    def tokenize(words: list[bytes]) -> list[list[int]]:
        texts = [word.decode() for word in words]
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def find_split_points(data: np.ndarray) -> np.ndarray:
        is_boundary = _find_word_boundaries(data)
        for match in chain.from_iterable(
            pattern.finditer(data) for pattern in added_patterns
        ):
            is_boundary[match.start() : match.end() + len(match[0])] = False
        return is_boundary & can_split_words

    # Byte-level tokens use one character per byte, so their string length is their byte length.
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return WordCache(
        tokenize,
        find_split_points,
        np.bincount([*byte_lengths], [*byte_lengths.values()]).astype(np.int32),
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: bytes,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by
    a hash of the text, and duplicate rows are kept. Each text is encoded in one piece, which takes
    about ten times its size in memory.

    Args:
        folder: Output folder for the files and their manifest. Must not already have a manifest.
        tokenizer: The contents of a ``tokenizer.json``.
        percentile: Percentage of a block's token ids that must fit its bit width without patching.
        file_tokens: Approximate maximum number of tokens per file. Documents never span files.
    """
    if not 0 <= percentile <= 100 or not 0 <= end_id < 2**32:
        raise InvalidSetting(
            "the percentile lies from 0 to 100, and the end id has 32 bits"
        )
    output_uri = file_sets.prepare_output_folder(docs.sparkSession, folder)
    get_encoder = broadcast_per_worker(docs.sparkSession, cached_tokenizer, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches_by_bytes(batches)
        for file_index, first_slice in enumerate(slices):
            with file_sets.new_file(output_uri, ".ids") as (name, stream):
                writer = TokenWriter(stream, percentile)
                for batch in chain([first_slice], slices):
                    ids, offsets = get_encoder().encode(
                        batch["text"].cast(pa.binary()).to_pylist()
                    )
                    ids_with_eos = np.insert(ids, offsets[1:], end_id)
                    writer.add(
                        batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            file_info = {
                "name": name,
                "task": TaskContext.get().partitionId(),
                "number": file_index,
            }
            counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist([file_info | counts])

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text())
    partitioned = texts.withColumn("tie", xxhash64("text")).repartitionByRange(
        "doc_id", "tie"
    )
    written = partitioned.sortWithinPartitions("doc_id", "tie").mapInArrow(
        write_partition, _WRITTEN_FILES_SCHEMA
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("task", "number")) - col(
        "n_tokens"
    )
    files = materialize(written, "token-files").withColumn("start", start_offset)
    file_sets.commit(files.drop("task", "number"), output_uri)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, as a data loader would map them.
    A checksum mismatch in any file fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_sets.open_file(entry["path"]) as file:
                for doc_ids, ids, offsets in TokenReader(file).documents():
                    byte_offsets = (4 * (offsets - offsets[0])).astype(np.int32)
                    buffers = [
                        None,
                        pa.py_buffer(byte_offsets),
                        pa.py_buffer(ids.astype("<u4")),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": pa.Array.from_buffers(
                                pa.binary(), len(doc_ids), buffers
                            ),
                        }
                    )

    files = file_sets.repartition_by_file(
        file_sets.read_file_manifest(spark, folder).select("path", "start")
    )
    return files.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions between UTF-8 bytes where ``ByteLevel`` always ends a word.

    A word ends between a letter and an ASCII non-letter, and between a visible character and
    whitespace. A single line feed before a visible character is a separate word.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = data - ord("!") < 94
    ends_letter = is_letter.copy()
    lead_idx = np.flatnonzero((data & 0xE0) == 0xC0)
    ends_letter[lead_idx + 1] = _TWO_BYTE_LETTERS[
        data[lead_idx] & 0x1F, data[lead_idx + 1] & 0x3F
    ]
    next_byte = data[1:]
    is_boundary = ends_letter[:-1] & ~is_letter[1:] & (next_byte < 0x80)
    is_boundary |= is_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:] |= is_boundary[:-1] & (next_byte[:-1] == ord("\n")) & is_visible[2:]
    return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a word's tokens are context-independent and decode to exactly its bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    context_options = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and set(model["vocab"] if "merges" in model else ())
        >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in context_options
        )
    )
