"""SentencePiece text normalization that tracks the source offset of each output byte.

A model stores its rules as a precompiled character map: a double-array trie of UTF-8 prefixes whose
values are offsets into a pool of replacements. The longest matching prefix applies at each position.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from repolink.llm.piece_model import USER_DEFINED, PieceModel

_SPACE = b" "
_SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}".encode()


class AlignedText(NamedTuple):
    """Normalized ``text``, with the source offset of each byte and of its end in ``origins``."""

    text: bytes
    origins: np.ndarray


class _Rewrite(NamedTuple):
    stop: int
    replacement: bytes


class CharacterMap:
    """A precompiled character map. Each 32-bit unit of its trie is a node or a value."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self._pool = compiled[4 + trie_bytes :]
        self._label = units & 0x800000FF
        self._is_final = (units & 0x100) != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, _Rewrite]]:
        """Yield the rules matching at any of ``starts``, shortest first, in a vectorized trie walk."""
        nodes, depth = np.zeros(len(starts), np.int64), 0
        while len(starts):
            in_bounds = starts + depth < len(data)
            starts, byte = starts[in_bounds], data[starts[in_bounds] + depth]
            nodes = self._children[nodes[in_bounds]] ^ byte
            is_match = self._label[nodes] == byte
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            is_final = self._is_final[nodes]
            pool_offsets = self._value[self._children[nodes[is_final]]]
            for start, offset in zip(starts[is_final].tolist(), pool_offsets.tolist()):
                yield start, _Rewrite(
                    start + depth, self._pool[offset : self._pool.index(0, offset)]
                )


class Normalizer:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, model: PieceModel):
        self._trims = model.remove_extra_spaces
        self._adds_space = model.add_dummy_prefix
        self._space_goes_last = model.space_as_suffix
        self._space = _SPACE_SYMBOL if model.escape_spaces else _SPACE
        self._map = CharacterMap(model.character_map) if model.character_map else None
        symbols = [
            piece.spelling for piece in model.pieces if piece.kind == USER_DEFINED
        ]
        longest_first = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbol = re.compile(b"(?=(%b))" % longest_first) if symbols else None

    def __call__(self, source: bytes) -> AlignedText:
        """Normalize valid UTF-8. Output bytes map to the start of their source character or match."""
        data = np.frombuffer(source, np.uint8)
        is_char_start = (data & 0xC0) != 0x80
        origins = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        rewrites = self._rewrites(source, is_char_start)
        text, origins = (
            _apply_rewrites(rewrites, source, origins)
            if rewrites
            else (source, origins)
        )

        content_start = _skip_leading_spaces(source, rewrites) if self._trims else 0
        if content_start == len(source):
            return AlignedText(b"", np.zeros(1, np.int32))
        if self._trims:
            text, origins = _collapse_spaces(text, origins)

        add_prefix = self._adds_space and not self._space_goes_last
        if add_prefix:
            text = _SPACE + text
            origins = np.append(np.int32(content_start), origins)
        widths = np.where(
            np.frombuffer(text, np.uint8) == ord(_SPACE), len(self._space), 1
        )
        text = text.replace(_SPACE, self._space)
        origins = np.append(origins.repeat(widths), np.int32(len(source)))
        if self._trims:
            text = text.decode().rstrip(self._space.decode()).encode()
            origins = origins[: len(text) + 1]
        if self._adds_space and not add_prefix:
            text = text + self._space
            origins = np.pad(origins, (0, len(self._space)), "edge")
        return AlignedText(text, origins)

    def _rewrites(
        self, source: bytes, is_char_start: np.ndarray
    ) -> dict[int, _Rewrite]:
        """Return non-overlapping rewrites by start offset. User-defined symbols are preserved."""
        longest_matches = {}
        if self._map:
            data = np.frombuffer(source, np.uint8)
            longest_matches.update(
                self._map.prefixes(data, np.flatnonzero(is_char_start))
            )
        if self._symbol:
            for match in self._symbol.finditer(source):
                longest_matches[match.start()] = _Rewrite(match.end(1), match[1])
        selected, consumed = {}, 0
        for start, rewrite in sorted(longest_matches.items()):
            if start >= consumed:
                selected[start], consumed = rewrite, rewrite.stop
        return selected


def _apply_rewrites(
    rewrites: dict[int, _Rewrite], source: bytes, origins: np.ndarray
) -> tuple[bytes, np.ndarray]:
    widths = np.ones(len(source), np.int32)
    parts = []
    consumed = 0
    for start, (stop, replacement) in rewrites.items():
        parts += source[consumed:start], replacement
        widths[start], widths[start + 1 : stop], consumed = len(replacement), 0, stop
    return b"".join([*parts, source[consumed:]]), origins.repeat(widths)


def _skip_leading_spaces(source: bytes, rewrites: dict[int, _Rewrite]) -> int:
    pos = 0
    while (
        rewrite := rewrites.get(pos, _Rewrite(pos + 1, source[pos : pos + 1]))
    ).replacement == _SPACE:
        pos = rewrite.stop
    return pos


def _collapse_spaces(text: bytes, origins: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Drop leading spaces, and keep only the spaces from each run's first source character."""
    keep_mask = np.ones(len(text), bool)
    for run in re.finditer(rb"^ +|  +", text):
        start, stop = run.span()
        keep_mask[start:stop] = (origins[start:stop] == origins[start]) & (start > 0)
    return np.frombuffer(text, np.uint8)[keep_mask].tobytes(), origins[keep_mask]
