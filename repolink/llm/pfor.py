"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 256.

Each block subtracts its minimum and bit-packs the results, using the bit width needed for a given
percentile of the values. Values that need more bits are patched from an exception list (Zukowski
et al., "Super-scalar RAM-CPU cache compression", 2006). All integers are little-endian, and the
block layout is:

    header      u32 minimum, u8 bit width, u8 exception count, u8 bytes per patch
    planes      one 32-byte bit plane for each of the low ``width`` bits, one bit per value
    exceptions  a u8 position and a patch (the bits above the width) for each exception
"""

import math

import numpy as np

BLOCK_SIZE = 256

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("n_patches", "u1"), ("patch_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("patch", "<u4")])
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size, padding the last block with the last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = (
        np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge")
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    blocks -= headers["base"][:, None]
    rank = max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1
    headers["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])

    patches = blocks >> headers["width"][:, None]
    outlier_indices = np.flatnonzero(patches != 0)
    headers["n_patches"] = np.bincount(
        outlier_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    headers["patch_bytes"] = (_bit_length(patches.max(axis=1)) + 7) // 8
    exceptions = np.zeros(len(outlier_indices), _EXCEPTION_DTYPE)
    exceptions["position"], exceptions["patch"] = (
        outlier_indices % BLOCK_SIZE,
        patches.take(outlier_indices),
    )

    has_plane, has_exception_byte, lengths = _layout(headers)
    planes = np.zeros((*has_plane.shape, _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits((byte & 1 << bit % 8).ravel()).reshape(
            -1, _PLANE_BYTES
        )

    section_ids = _byte_section_ids(lengths)
    data = np.empty(len(section_ids), np.uint8)
    data[section_ids == 0] = headers.view(np.uint8)
    data[section_ids == 1] = planes[has_plane].ravel()
    data[section_ids == 2] = exceptions.view(np.uint8)[has_exception_byte]
    return data, lengths.sum(axis=1)


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks in ``data``, given the byte offset of each block."""
    headers = (
        data[np.add.outer(block_offsets, np.arange(_HEADER_DTYPE.itemsize))]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    has_plane, has_exception_byte, lengths = _layout(headers)
    section_ids = _byte_section_ids(lengths)
    if len(section_ids) != len(data):
        raise ValueError("the blocks are not as long as their headers say")

    planes = np.zeros((*has_plane.shape, _PLANE_BYTES), np.uint8)
    planes[has_plane] = data[section_ids == 1].reshape(-1, _PLANE_BYTES)
    values = np.zeros(len(headers) * BLOCK_SIZE, np.uint32)
    for low_bit in range(0, planes.shape[1], 8):
        byte = np.zeros(len(values), np.uint8)
        for bit in range(low_bit, min(low_bit + 8, planes.shape[1])):
            byte |= np.unpackbits(planes[:, bit].ravel()) << bit % 8
        values |= byte.astype(np.uint32) << low_bit

    block_indices = np.repeat(np.arange(len(headers)), headers["n_patches"])
    exceptions = np.zeros(len(block_indices), _EXCEPTION_DTYPE)
    exceptions.view(np.uint8)[has_exception_byte] = data[section_ids == 2]
    patches = exceptions["patch"] << headers["width"][block_indices]
    values[block_indices * BLOCK_SIZE + exceptions["position"]] |= patches
    return (values.reshape(-1, BLOCK_SIZE) + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the stored bit planes and exception bytes, and each block's section lengths."""
    width = headers["width"].astype(np.int64)
    n_patches = headers["n_patches"].astype(np.int64)
    entry_bytes = 1 + headers["patch_bytes"].astype(np.int64)
    has_plane = np.arange(width.max(initial=0)) < width[:, None]
    has_byte = (np.arange(_EXCEPTION_DTYPE.itemsize) < entry_bytes[:, None]).repeat(
        n_patches, axis=0
    )
    lengths = [
        np.full_like(width, _HEADER_DTYPE.itemsize),
        width * _PLANE_BYTES,
        n_patches * entry_bytes,
    ]
    return has_plane, has_byte.ravel(), np.column_stack(lengths)


def _byte_section_ids(lengths: np.ndarray) -> np.ndarray:
    n_blocks, n_sections = lengths.shape
    return np.tile(np.arange(n_sections, dtype=np.uint8), n_blocks).repeat(
        lengths.ravel()
    )
