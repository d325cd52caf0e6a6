"""Loader for SentencePiece `.model` files."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and piece types indexed by id, with `SPACE_MARK` replaced by a plain space.

    `normalizing_file` holds the raw model file if the model normalizes characters, e.g. with NFKC.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    adds_prefix: bool
    trims_spaces: bool
    normalizing_file: bytes | None = None


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a unigram or BPE model, by default from `$TOKENIZER_DIR/piece_bpe_32k.model`.

    Only the calling process reads the file. To avoid incorrect tokenization, raises `ValueError`
    for models with whitespace as a suffix, denormalization rules, or user-defined or unused pieces.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a model, or set TOKENIZER_DIR")
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    content = model_path.read_bytes()
    fields = list(_parse_protobuf_fields(content))
    entries = [
        dict(_parse_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_parse_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
    if (
        trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
        or trainer.get(_SPACE_AS_SUFFIX)
        or denormalizer.get(_CHARACTER_MAP)
        or not normalizer.get(_ESCAPE_SPACES, True)
        or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
    ):
        raise ValueError(
            f"{model_path} uses options of SentencePiece that are not supported"
        )
    return PieceModel(
        pieces=tuple(
            entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        kinds=kinds,
        is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
        adds_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
        trims_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
        normalizing_file=content if normalizer.get(_CHARACTER_MAP) else None,
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        offset += 1
        byte = message[offset - 1]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
