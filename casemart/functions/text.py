"""Native Spark expressions for text cleaning."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    btrim,
    coalesce,
    concat,
    format_number,
    initcap,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    try_url_decode,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F. Spark's `trim` only removes spaces,
# and the regex class `\s` misses most of the other characters.
WHITESPACE = (
    r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
_WHITESPACE_CHARS = "".join(re.findall(WHITESPACE, "".join(map(chr, range(0x10000)))))

# Safety issues arrive as serialized lists such as ['a', "b"]. These constants define the list
# punctuation, the exporters' placeholder for a missing list, and the label for a case with no issues.
LIST_PUNCTUATION = "[]\"'"
MISSING_LIST = "nan"
NO_ISSUES = "none"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"{WHITESPACE}+", " ")


def tidy_whitespace(text: Column) -> Column:
    """Collapse and trim whitespace. Blank text becomes an empty string; nulls are preserved."""
    # Fast path: most values have only single spaces, and checking is several times cheaper than
    # a regex replacement.
    is_collapsed = text.rlike(r"\A(?>[ -~\xA1-\x{167F}]*)\z") & ~text.contains("  ")
    return trim(when(is_collapsed, text).otherwise(collapse_whitespace(text)))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only whitespace, or null for null input."""
    starts_with_visible_ascii = text.between("!", "~")
    return ~starts_with_visible_ascii & (strip_whitespace(text) == "")


def sentence_case(text: Column) -> Column:
    """Title-case the first character and lowercase the rest, using full Unicode case mappings.

    The whole string is lowercased before the first character is removed, because a letter's
    lowercase form can depend on what precedes it (final sigma) and can span multiple characters.
    """
    first_char = substring(text, 1, 1)
    return concat(
        initcap(first_char), substr(lower(text), length(lower(first_char)) + 1)
    )


def safety_label(issues: Column) -> Column:
    """Convert a serialized list of issues to a non-null label such as `hate, pii`.

    Case, commas, inner spacing and item order are preserved.
    """
    is_null_or_empty = issues.isNull() | (issues == "[]")
    is_missing_token = strip_whitespace(issues) == MISSING_LIST
    items = strip_whitespace(translate(issues, LIST_PUNCTUATION, ""))
    label = when(~(is_null_or_empty | is_missing_token), nullif(items, lit("")))
    return coalesce(label, lit(NO_ISSUES))


def is_flagged(label: Column) -> Column:
    """Return whether a safety label contains any issue, or null for a null label."""
    return label != NO_ISSUES


def label_issues(label: Column) -> Column:
    """Split a safety label into a non-null array of distinct, lowercase issues."""
    items = split(coalesce(label, lit("")), ",")
    issues = transform(items, lambda item: lower(strip_whitespace(item)))
    return array_except(issues, lit(["", NO_ISSUES]))


def words(text: Column, shortest: int = 2) -> Column:
    """Tokenize text into lowercase runs of at least `shortest` letters, preserving order."""
    return regexp_extract_all(lower(text), lit(rf"[\p{{L}}\p{{M}}]{{{shortest},}}"), 0)


def file_basename(path: Column) -> Column:
    """Return the last slash-separated segment of a path."""
    return substring_index(path, "/", -1)


def decode_object_key(key: Column) -> Column:
    """URL-decode a notification's object key, returning it unchanged if decoding fails.

    `+` decodes to a space and `%XX` to a UTF-8 byte.
    """
    # Spark decodes invalid UTF-8 to U+FFFD, so mask any already in the key to detect failures.
    probe = try_url_decode(regexp_replace(key, "(?i)%EF%BF%BD|\ufffd", "_"))
    is_decodable = ~key.rlike(r"%(?!\p{XDigit}{2})") & ~probe.contains("\ufffd")
    return when(~key.contains("%") | is_decodable, try_url_decode(key)).otherwise(key)


def format_thousands(number: Column) -> Column:
    """Format a number as an integer with Brazilian thousands separators, e.g. 1.234.567."""
    return translate(format_number(number, 0), ",", ".")
