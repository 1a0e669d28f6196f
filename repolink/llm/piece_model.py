"""Parse the fields needed for encoding from a SentencePiece ``.model`` file (a protobuf message)."""

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from repolink.errors import InvalidSetting

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
SPELLING, KIND = 1, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
# Enum values for piece types and model types.
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM, BPE = 1, 2

# Protobuf wire types used in model files.
_VARINT, _BYTES, _FLOAT = 0, 2, 5

Field = tuple[int, int | float | bytes]


class Piece(NamedTuple):
    """A vocabulary entry, with its UTF-8 text and piece type."""

    spelling: bytes
    kind: int


class PieceModel:
    """A parsed model's vocabulary, ordered by id, and its settings, with defaults for unset fields."""

    def __init__(self, content: bytes):
        self._fields = list(read_fields(content))
        entries = (dict(read_fields(entry)) for entry in self._values(PIECES))
        self.pieces = [
            Piece(entry[SPELLING], entry.get(KIND, NORMAL)) for entry in entries
        ]

        trainer_spec = dict(read_fields(b"".join(self._values(TRAINER))))
        self.is_bpe = trainer_spec.get(MODEL_TYPE, UNIGRAM) == BPE
        self.space_as_suffix = bool(trainer_spec.get(SPACE_AS_SUFFIX, False))
        self.byte_fallback = bool(trainer_spec.get(BYTE_FALLBACK, False))

        normalizer_spec = dict(read_fields(b"".join(self._values(NORMALIZER))))
        self.character_map = normalizer_spec.get(CHARACTER_MAP, b"")
        self.add_dummy_prefix = bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True))
        self.remove_extra_spaces = bool(normalizer_spec.get(REMOVE_EXTRA_SPACES, True))
        self.escape_spaces = bool(normalizer_spec.get(ESCAPE_SPACES, True))

    def for_normalized_text(self) -> bytes:
        """Serialize a model with the same vocabulary, configured for already normalized text."""
        retained_fields = [
            (number, value)
            for number, value in self._fields
            if number in (PIECES, TRAINER)
        ]
        normalizer_fields = [
            (ADD_DUMMY_PREFIX, False),
            (REMOVE_EXTRA_SPACES, False),
            (ESCAPE_SPACES, self.escape_spaces),
        ]
        return write_fields(
            [*retained_fields, (NORMALIZER, write_fields(normalizer_fields))]
        )

    def _values(self, field_number: int) -> Iterator[bytes]:
        return (value for number, value in self._fields if number == field_number)


def read_fields(message: bytes) -> Iterator[Field]:
    """Yield each field's number and value. Strings and nested messages are left as raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        elif wire_type == _BYTES:
            size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        elif wire_type == _FLOAT:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            raise InvalidSetting(
                f"the model's field {number} has the wire type {wire_type}"
            )
        yield number, value


def write_fields(fields: Iterable[Field]) -> bytes:
    """Serialize the fields as a protobuf message."""
    parts = []
    for number, value in fields:
        if isinstance(value, bytes):
            parts += (
                _encode_varint(8 * number + _BYTES),
                _encode_varint(len(value)),
                value,
            )
        elif isinstance(value, float):
            parts += _encode_varint(8 * number + _FLOAT), struct.pack("<f", value)
        else:
            parts += _encode_varint(8 * number + _VARINT), _encode_varint(value)
    return b"".join(parts)


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    """Decode the varint at ``offset`` and return its value and the next offset."""
    if message[offset] < 0x80:
        return message[offset], offset + 1
    high_bits, next_offset = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 0x7F, next_offset


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
