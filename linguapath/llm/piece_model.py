"""Load the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

# Enum values and field numbers from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 2, 3, 4

SPACE_SYMBOL = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()
_VARINT_PATTERN = re.compile(rb"[\x80-\xff]*[\x00-\x7f]")


@dataclass(frozen=True)
class PieceModel:
    """Pieces indexed by id, with U+2581 replaced by spaces, plus the serialized model file."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    dummy_prefix: bool
    serialized: bytes

    def ordinary(self) -> dict[str, int]:
        """Map each normal piece, i.e. one that can match input text, to its id."""
        return {
            text: piece_id
            for piece_id, text in enumerate(self.texts)
            if self.kinds[piece_id] == NORMAL
        }

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each id decodes to."""
        special_surfaces = {UNKNOWN: UNKNOWN_SURFACE, CONTROL: b""}
        return [
            (
                bytes([int(text[1:-1], 16)])
                if kind == BYTE
                else special_surfaces.get(kind, text.encode())
            )
            for text, kind in zip(self.texts, self.kinds)
        ]


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a lossless unigram or BPE model, i.e. one with byte fallback and no normalisation."""
    serialized = Path(path).read_bytes()
    model = _parse_protobuf_fields(serialized)
    trainer, normalizer = (
        _parse_protobuf_fields(b"".join(model[field]))
        for field in (_TRAINER, _NORMALIZER)
    )
    pieces = [_parse_protobuf_fields(piece) for piece in model[_PIECES]]
    kinds = tuple(_get_last_value(piece, _KIND, NORMAL) for piece in pieces)
    algorithm = _get_last_value(trainer, _ALGORITHM, UNIGRAM)
    unsupported = {
        "is neither a unigram nor a BPE model": algorithm not in (UNIGRAM, BPE),
        "has no byte fallback": kinds.count(BYTE) != 256,
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "puts spaces after words": _get_last_value(trainer, _SPACE_AS_SUFFIX, 0),
        "normalises characters": _get_last_value(normalizer, _CHARACTER_MAP, b""),
        "removes extra spaces": _get_last_value(normalizer, _REMOVE_EXTRA_SPACES, 1),
    }
    if errors := [message for message, failed in unsupported.items() if failed]:
        raise ValueError(f"{path} {' and '.join(errors)}")
    return PieceModel(
        texts=tuple(
            piece[_TEXT][-1].decode().replace(SPACE_SYMBOL, " ") for piece in pieces
        ),
        scores=tuple(
            struct.unpack("<f", _get_last_value(piece, _SCORE, bytes(4)))[0]
            for piece in pieces
        ),
        kinds=kinds,
        algorithm=algorithm,
        dummy_prefix=bool(_get_last_value(normalizer, _DUMMY_PREFIX, 1)),
        serialized=serialized,
    )


def _get_last_value(
    fields: dict[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        varint_bytes = _VARINT_PATTERN.match(message, offset)[0]
        offset += len(varint_bytes)
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(varint_bytes))

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
