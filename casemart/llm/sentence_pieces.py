"""Encode text to SentencePiece token ids and decode it, matching the reference implementation.

Both run in a single pass without a shuffle. Each task splits its texts into space-prefixed words,
segments only the distinct words that are not cached yet (see `piece_lattice`) and gathers their
ids. The `sentencepiece` package is only required for models with a character normalization table.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casemart.llm import arrays
from casemart.llm.batches import with_computed_columns
from casemart.llm.piece_lattice import Lattice
from casemart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from casemart.llm.words import valid_utf8_text

UNKNOWN_TEXT = " ⁇ "

_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 32 << 20
_WORDS_PER_BATCH = 20_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, without BOS or EOS tokens.

    Null text yields null and empty text yields an empty array. There is no limit on text or word
    length. Rows are encoded independently, so `doc_id` may be null or duplicated. Segmentation ties
    are broken as in SentencePiece. An existing `token_ids` column is replaced, and empty input
    yields empty output.
    """
    return with_computed_columns(
        docs, valid_utf8_text(), "token_ids array<int>", _Encoder(model), _BATCH_BYTES
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` text column.

    For a model with byte fallback and no normalization this restores the original text, except that
    the space marker U+2581 becomes a space. A null array yields null. Control ids are skipped,
    unknown, null or out-of-range ids decode to `UNKNOWN_TEXT`, and invalid UTF-8 decodes to U+FFFD.
    An existing `decoded` column is replaced, and empty input yields empty output.
    """
    return with_computed_columns(
        df, col("token_ids"), "decoded string", _make_decoder(model)
    )


def encode_checked(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Like `encode`, but also add `n_tokens` (0 for null) and a `round_trip` validation flag."""
    encoder = _Encoder(model)
    decoder = _make_decoder(model)

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encoder(texts)
        (decoded,) = decoder(ids)
        token_counts = ids.value_lengths().fill_null(0).cast(pa.int64())
        return [ids, token_counts, pc.equal(decoded, texts).fill_null(True)]

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_computed_columns(
        docs, valid_utf8_text(), schema, encode_and_verify, _BATCH_BYTES
    )


class _Encoder:
    """Per-task batch encoder with a size-bounded cache of segmented words."""

    def __init__(self, model: PieceModel) -> None:
        self._lattice = Lattice(model)
        self._adds_prefix = model.adds_prefix
        self._trims_spaces = model.trims_spaces
        self._normalizer = _normalizer(model)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._parts_words = _build_word_boundary_table(model)
        self._forget()

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        data, text_offsets = arrays.get_bytes_and_offsets(
            self._marked(texts.fill_null(""))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts_words[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()

        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        ids = ids_per_word.flatten().to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if (is_unknown := ids == self._unknown_id).any():
            # Collapse consecutive unknown characters within a text into one token.
            keep_mask = ~is_unknown | arrays.mask_first_in_run(ids)
            keep_mask[offsets[offsets < len(ids)]] = True
            ids = ids[keep_mask]
            offsets = arrays.counts_to_offsets(keep_mask)[offsets]
        return [
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids, mask=texts.is_null()
            )
        ]

    def _marked(self, texts: pa.Array) -> pa.Array:
        """Normalize texts for the model, using a space as the word-start marker."""
        if self._normalizer is not None:
            normalized = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
            return pc.replace_substring(normalized, SPACE_MARK, " ")
        if self._trims_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, f" {SPACE_MARK}")
        if self._adds_prefix:
            prefixes = pc.binary_repeat(" ", pc.not_equal(texts, "").cast(pa.int64()))
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        ids = [self._ids]
        for start in range(0, len(misses), _WORDS_PER_BATCH):
            batch = words.take(misses[start : start + _WORDS_PER_BATCH]).to_numpy(
                zero_copy_only=False
            )
            segmented = self._lattice.segment(
                word.decode(errors="replace") for word in batch
            )
            ids.append(pa.array(segmented, _TOKEN_IDS_TYPE))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _normalizer(model: PieceModel) -> object | None:
    """Return a SentencePiece normalizer, or None if the model has no normalization table."""
    if model.normalizing_file is None:
        return None
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model.normalizing_file)


def _build_word_boundary_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be split without changing the tokenization.

    A split is safe at a character boundary if no piece contains the pair, most commonly before a
    word-start marker.
    """
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    pieces = [piece for piece, kind in zip(model.pieces, model.kinds) if kind == NORMAL]
    data, offsets = arrays.get_bytes_and_offsets(pa.array(pieces, pa.string()))
    inner_indices = np.delete(np.arange(len(data)), offsets[:-1])
    can_split[data[inner_indices - 1], data[inner_indices]] = False
    return can_split.ravel()


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], list[pa.Array]]:
    surfaces = pa.array(map(_piece_to_bytes, model.pieces, model.kinds), pa.binary())
    strip_prefix = model.adds_prefix or model.trims_spaces
    has_prefix = np.array(
        [strip_prefix and piece.startswith(" ") for piece in model.pieces]
    )
    return partial(
        _decode,
        surfaces=surfaces,
        marked=has_prefix,
        unknown=model.kinds.index(UNKNOWN),
    )


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(kind, piece).encode()


def _decode(
    lists: pa.Array, surfaces: pa.Array, marked: np.ndarray, unknown: int
) -> list[pa.Array]:
    ids = lists.flatten().fill_null(unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown)
    data, piece_offsets = arrays.get_bytes_and_offsets(surfaces.take(ids))
    text_offsets = piece_offsets[
        arrays.counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    ]
    starts = text_offsets[:-1].copy()
    ends = text_offsets[1:]

    # Strip the space prefix that the encoder added to each text's first piece.
    non_empty = np.flatnonzero(ends > starts)
    starts[non_empty] += marked[
        ids[np.searchsorted(piece_offsets, starts[non_empty], "right") - 1]
    ]
    texts = [
        str(data[start:end], "utf-8", "replace") for start, end in zip(starts, ends)
    ]
    return [
        pa.array(
            texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False)
        )
    ]
