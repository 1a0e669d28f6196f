"""A random-access file format for token ids. All numbers are little-endian.

blocks        the concatenated token ids of all documents, encoded with ``pfor``
block index   i64 start offset of each block, then the end offset of the last block
documents     per document: i64 id, u8 has-id flag, i64 token count, u32 CRC-32 of its tokens
footer        u64 block count, u64 document count, u32 CRC-32 of both indexes, b"PFORIDS1"
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from repolink.errors import InvalidInput
from repolink.llm import pfor
from repolink.llm.documents import sizes_to_offsets, chunk_ranges_by_size

_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<QQI8s")
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8"), ("crc32", "<u4")]
)
_IDS_PER_READ = 1 << 19


class TokenWriter:
    """Streams documents to a token file, buffering only the indexes and one partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float = 90):
        self._stream = stream
        self._percentile = percentile
        self._pending = np.empty(0, np.uint32)
        self._block_sizes = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and the offsets delimiting them."""
        documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["n_tokens"], documents["crc32"] = np.diff(offsets), _checksums(
            ids, offsets
        )
        self._documents.append(documents)
        self.n_documents, self.n_tokens = self.n_documents + len(
            doc_ids
        ), self.n_tokens + len(ids)

        buffered = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            buffered, [len(buffered) - len(buffered) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Write the last block, the indexes and the footer."""
        self._write_blocks(self._pending)
        offsets = sizes_to_offsets(np.concatenate(self._block_sizes)).astype(
            _OFFSET_DTYPE
        )
        indexes = offsets.tobytes() + np.concatenate(self._documents).tobytes()
        footer = _FOOTER.pack(
            len(offsets) - 1, self.n_documents, zlib.crc32(indexes), _MAGIC
        )
        self._stream.write(indexes + footer)

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, sizes = pfor.encode(ids, self._percentile)
        self._stream.write(data)
        self._block_sizes.append(sizes)


class TokenReader:
    """Reads a token file using its indexes. Raises ``InvalidInput`` on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = max(0, file.size() - _FOOTER.size)
        footer = file.read_at(_FOOTER.size, footer_offset).rjust(_FOOTER.size)
        n_blocks, n_documents, checksum, magic = _FOOTER.unpack(footer)
        block_index_bytes = (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        index_bytes = block_index_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        if magic != _MAGIC or index_bytes > footer_offset:
            raise InvalidInput("a token file is cut off or of another format")
        indexes = file.read_at(index_bytes, footer_offset - index_bytes)
        if zlib.crc32(indexes) != checksum:
            raise InvalidInput("a token file's index is damaged")
        self._offsets = np.frombuffer(indexes[:block_index_bytes], _OFFSET_DTYPE)
        self._documents = np.frombuffer(indexes[block_index_bytes:], _DOCUMENT_DTYPE)
        self._bounds = sizes_to_offsets(self._documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self._bounds[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        first_block, n_skipped = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._offsets[
            first_block : (stop + pfor.BLOCK_SIZE - 1) // pfor.BLOCK_SIZE + 1
        ]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        try:
            return pfor.decode(data, offsets[:-1] - offsets[0])[
                n_skipped : n_skipped + stop - start
            ]
        except ValueError as error:
            raise InvalidInput("a token file's blocks are damaged") from error

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of (doc ids, checksum-verified token ids, token offsets in the file)."""
        for start, stop in chunk_ranges_by_size(
            self._documents["n_tokens"], _IDS_PER_READ
        ):
            documents = self._documents[start:stop]
            offsets = self._bounds[start : stop + 1]
            ids = self.ids(offsets[0], offsets[-1])
            if _checksums(ids, offsets - offsets[0]) != documents["crc32"].tolist():
                raise InvalidInput("a token file's ids are damaged")
            yield pa.array(
                documents["doc_id"].copy(), mask=~documents["has_id"]
            ), ids, offsets


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    little_endian = np.ascontiguousarray(ids, "<u4")
    return [
        zlib.crc32(little_endian[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
