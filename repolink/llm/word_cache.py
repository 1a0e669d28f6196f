"""Word-level tokenization cache that tokenizes each distinct word once.

Text can be split at boundaries that no token can span without changing its token ids. Most of the
resulting words have been seen before, and a cache lookup is several times faster than
re-tokenizing them.
"""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repolink.llm.documents import sizes_to_offsets, chunk_ranges_by_size

# Approximate text length (in words) and batch size (in bytes) for the best tokenizer throughput.
_WORDS_PER_TEXT = 32
_BYTES_PER_CALL = 8 << 10


class WordCache:
    """A caching tokenizer wrapper that evicts half of its entries when it exceeds ``max_bytes``.

    Args:
        tokenize: Returns the token ids of each UTF-8 string in a batch.
        may_cut: Given n bytes, returns a mask of which of the n - 1 positions between them are
            safe split points.
        widths: The byte length of each token, indexed by id. Only used if texts can be split.
    """

    def __init__(
        self,
        tokenize: Callable[[list[bytes]], list[list[int]]],
        may_cut: Callable[[np.ndarray], np.ndarray],
        widths: np.ndarray,
        max_bytes: int = 96 << 20,
    ):
        self._tokenize = tokenize
        self._may_cut = may_cut
        self._widths = widths
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and each text's offsets in them."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = _to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = _get_array_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, tokenizing and caching any misses."""
        if self._known.nbytes > self._max_bytes:
            # Frequent words tend to be cached early, so keep the older half.
            self._known = self._known.take(np.arange(len(self._known) // 2))
        indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_new(new_words)
        if len(new_words):
            new_entries = pa.table({"word": new_words, "ids": new_ids})
            self._known = pa.concat_tables([self._known, new_entries])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Tokenize uncached words, concatenating those that can safely be split again afterwards."""
        data, offsets = _get_array_buffers(words)
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = ~self._may_cut(data)[offsets[1:-1] - 1]
        is_boundary[::_WORDS_PER_TEXT] = True
        texts = _to_binary_array(data, offsets[is_boundary])
        id_arrays = [np.empty(0, np.uint32)]
        counts = []
        for start, stop in chunk_ranges_by_size(
            np.diff(offsets[is_boundary]), _BYTES_PER_CALL
        ):
            batch_ids = self._tokenize(texts[start:stop].to_pylist())
            id_arrays.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        ids = np.concatenate(id_arrays)
        if is_boundary.all():
            return _to_binary_array(ids, 4 * sizes_to_offsets(counts))
        return _to_binary_array(
            ids, 4 * np.searchsorted(sizes_to_offsets(self._widths[ids]), offsets)
        )


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def _get_array_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a binary array, which must not be a slice."""
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets
