"""Case- and accent-insensitive text matching."""

import re
import sys
import unicodedata
from collections import defaultdict
from functools import cache
from hashlib import blake2b
from itertools import accumulate, groupby

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, StringType

from casemart.functions.text import WHITESPACE, tidy_whitespace


def fold_text(text: str) -> str:
    """Fold case and accents: apply NFD normalization, drop nonspacing marks and lowercase."""
    decomposed = unicodedata.normalize("NFD", text)
    marks = {
        ord(char): None
        for char in set(decomposed)
        if unicodedata.category(char) == "Mn"
    }
    return decomposed.translate(marks).lower()


def fold(text: Column) -> Column:
    """Apply `fold_text` to a column. Uses a pandas UDF because Spark lacks Unicode normalization."""
    return pandas_udf(_fold_texts, StringType())(text)


def contains_normalized(text: Column, term: str) -> Column:
    """Return whether `text` contains `term` after normalizing case, accents and whitespace.

    Null text yields false. A term that folds to ASCII, as Portuguese does, is converted to a regex
    that matches the original text, so no data leaves the JVM. Other terms fall back to the UDF.
    """
    normalized_term = re.sub(f"{WHITESPACE}+", " ", fold_text(term)).strip(" ")
    if normalized_term.isascii():
        is_match = text.rlike(_build_variant_pattern(normalized_term))
    else:
        is_match = tidy_whitespace(fold(text)).contains(normalized_term)
    return coalesce(is_match, lit(False))


def one_edit_keys(text: Column) -> Column:
    """Return an array of join keys for fuzzy matching.

    Two texts share a key if and only if their folded forms are within edit distance 1. The folded
    text is split at every position, with and without dropping the next character. Texts that yield
    the same prefix and suffix differ by at most that character. Prefixes and suffixes are encoded
    as chained 128-bit hashes, so the cost is linear in the text length.
    """
    return pandas_udf(_one_edit_keys, ArrayType(BinaryType()))(text)


def _one_edit_keys(texts: pd.Series) -> pd.Series:
    def extend_hash(digest: bytes, char: str) -> bytes:
        return blake2b(digest + char.encode(), digest_size=16).digest()

    def build_keys(text: str) -> list[bytes]:
        prefix_hashes = list(accumulate(text, extend_hash, initial=bytes(16)))
        suffix_hashes = list(
            accumulate(reversed(text), extend_hash, initial=bytes(16))
        )[::-1]
        return [
            prefix + suffix
            for skip in (0, 1)
            for prefix, suffix in zip(prefix_hashes, suffix_hashes[skip:])
        ]

    return _fold_texts(texts).map(build_keys, na_action="ignore")


def _fold_texts(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def _build_variant_pattern(normalized_term: str) -> str:
    char_patterns, mark_pattern = _build_ascii_variant_patterns()
    separator = f"{WHITESPACE}(?:{WHITESPACE}|{mark_pattern})*+"
    return f"(?:{mark_pattern})*+".join(
        separator if char == " " else char_patterns[char] for char in normalized_term
    )


@cache
def _build_ascii_variant_patterns() -> tuple[dict[str, str], str]:
    """Build a regex for each ASCII character's variants, and one for the marks folding removes."""
    variants = defaultdict(list)
    for code_point in range(sys.maxunicode + 1):
        char = chr(code_point)
        if (
            code_point < 128
            or unicodedata.decomposition(char)
            or unicodedata.category(char) == "Mn"
        ):
            variants[fold_text(char)].append(code_point)
    patterns = {
        text: _build_code_point_pattern(code_points)
        for text, code_points in variants.items()
        if text.isascii()
    }
    return patterns, patterns.pop("")


def _build_code_point_pattern(code_points: list[int]) -> str:
    """Build a regex that matches any of the code points.

    A coarse character class acts as a prefilter, so most characters skip the long, exact class.
    """
    chars = [re.escape(chr(code_point)) for code_point in code_points]
    latin1_chars = [
        char for char, code_point in zip(chars, code_points) if code_point < 0x100
    ]
    non_latin1_range = (
        f"{chars[len(latin1_chars)]}-{chars[-1]}" if chars != latin1_chars else ""
    )
    runs = (
        list(run)
        for _, run in groupby(range(len(code_points)), lambda i: code_points[i] - i)
    )
    exact_ranges = "".join(f"{chars[run[0]]}-{chars[run[-1]]}" for run in runs)
    return f"[{''.join(latin1_chars)}{non_latin1_range}](?<=[{exact_ranges}])"
