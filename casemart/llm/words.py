"""Words, as column expressions and as arrays inside a task."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
)

from casemart.llm.arrays import (
    counts_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    splitmix64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# For each byte of UTF-8 text, whether it belongs to a word, and whether to a term.
_WORD_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))
_TERM_BYTES = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The blocks of punctuation, symbols and emoji beyond ASCII.
_UNICODE_SYMBOL_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FE0F}\x{1F000}-\x{1FAFF}]"
)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def valid_utf8_text() -> Column:
    """The column `text` as tasks can take it: a string, with U+FFFD for bytes that are no UTF-8."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def extract_words(text: Column) -> Column:
    """The words of a text; none for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and all other letters as they are."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


class TokenizedTexts(NamedTuple):
    """The words of many texts, as byte ranges of one buffer in which a line feed ends each text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def begins_run(self, length: int) -> np.ndarray:
        """For each word, whether its text has `length` words from there on."""
        return np.arange(len(self.starts)) + length <= np.repeat(
            self.bounds[1:], self.counts
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, which are read eight at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        octets = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

        def hash_from(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            left = ends - starts
            content = splitmix64(octets[starts] & masks[np.minimum(left, 8)])
            return splitmix64(content + left.view(np.uint64) * _GOLDEN_RATIO)

        hashes = hash_from(self.starts, self.ends)
        long = np.flatnonzero(self.ends - self.starts > 8)
        more = (self.ends[long] - self.starts[long] - 1) // 8
        starts = np.repeat(self.starts[long], more) + 8 * concat_ranges(1, more)
        rest = hash_from(starts, np.repeat(self.ends[long], more))
        hashes[long] += np.add.reduceat(rest, counts_to_offsets(more)[:-1])
        return hashes


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """The words of each text, unchanged; none for null."""
    return _tokenize(texts, _WORD_BYTES)


def split_terms(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """What classifiers take as words: runs of letters and digits, in lower case."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_SYMBOL_PATTERN, " "),
        _TERM_BYTES,
    )


def ngram_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """For each word, a hash of the `length` words from there on, whichever text they are in."""
    multiplier = _GOLDEN_RATIO * (8 * seed + 1) % 2**64
    runs = hashes.copy()
    for shift in range(1, length):
        runs *= multiplier
        runs[:-shift] += hashes[shift:]
    return splitmix64(runs)


def _tokenize(texts: pa.Array | pa.ChunkedArray, members: bytes) -> TokenizedTexts:
    nothing = pa.scalar("", texts.type)
    line_feed = pa.scalar("\n", texts.type)
    data, bounds = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.fill_null(""), nothing, line_feed)
    )
    inside = np.frombuffer(data.tobytes().translate(members), bool)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return TokenizedTexts(data, bounds, starts, ends, np.searchsorted(starts, bounds))
