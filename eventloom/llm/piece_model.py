"""Parse the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from eventloom.errors import InputError

# Enum values for model types and piece types in the SentencePiece file format.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# The character that represents a space in pieces.
SPACE_SYMBOL = "▁"

# Protobuf field numbers used by the parser.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_ADD_DUMMY_PREFIX_FIELD = 3


@dataclass(frozen=True)
class SentencePieceModel:
    """A serialized model with its pieces, scores and piece types, indexed by token id."""

    serialized: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool

    @classmethod
    def parse(cls, serialized: bytes) -> SentencePieceModel:
        """Parse a unigram or BPE model. Raise ``InputError`` if it uses unsupported features."""
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        model_type = trainer_spec.get(_MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise InputError(
                "the model must be unigram or BPE, with spaces before words"
            )
        if {USER_DEFINED, UNUSED} & set(kinds):
            raise InputError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            serialized,
            [entry[_TEXT].decode() for entry in entries],
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds,
            is_bpe=model_type == BPE,
            adds_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX_FIELD, True)),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece type."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == kind
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, offset = message[offset], offset + 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value, offset
        shift += 7
