"""Parse a SentencePiece model from its protobuf file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE_MARK = "▁"
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Map each field number to its values: integers for varints, bytes otherwise."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value, shift, has_more = 0, 0, True
        while has_more:
            value, shift, has_more, offset = (
                value | (message[offset] & 127) << shift,
                shift + 7,
                message[offset] > 127,
                offset + 1,
            )
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields


def _parse_settings(*messages: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(b"".join(messages)).items()
    }


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(
        fields[1].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(3, PieceType.NORMAL)),
    )


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary and settings. Pieces are ordered by id, with ``SPACE_MARK`` replaced by a space."""

    pieces: list[Piece]
    is_bpe: bool
    adds_space: bool
    squeezes_spaces: bool
    character_map: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model, rejecting features the transducer does not support to avoid incorrect ids."""
        fields = _parse_protobuf_fields(content)
        trainer_spec = _parse_settings(*fields[2])
        normaliser_spec = _parse_settings(*fields[3])
        pieces = [_parse_piece(_parse_settings(message)) for message in fields[1]]
        algorithm = trainer_spec.get(3, _UNIGRAM)
        unsupported = {
            "a word or character model": algorithm not in (_UNIGRAM, _BPE),
            "a character map for decoding": _parse_settings(*fields[5]).get(2),
            "spaces that are unmarked or end a piece": not normaliser_spec.get(5, True)
            or trainer_spec.get(24),
            "user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"The model file is not supported, because it has {' and '.join(reasons)}."
            )
        adds_space = bool(normaliser_spec.get(3, True))
        squeezes_spaces = bool(normaliser_spec.get(4, True))
        return cls(
            pieces,
            algorithm == _BPE,
            adds_space,
            squeezes_spaces,
            normaliser_spec.get(2, b""),
        )
