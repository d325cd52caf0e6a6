"""Secret detection and redaction using only native Spark expressions.

Known formats are matched by regex. Other long tokens are scored by two character-level Markov
models, one of random strings and one of ordinary identifiers, and flagged if much more likely under
the first. The log-likelihood ratios are a fixed-size literal, so scanning needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from casemart.llm.frames import (
    collection_literal,
    let,
    prefix_scan,
    total,
    with_struct_fields,
)

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Patterns for password, token or key assignments, access key ids and long hexadecimal strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"

# Candidate tokens scored by the Markov models, and their character classes.
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_TOKEN = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{16,}}"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_-",
)
_CODE_POINTS = range(ord("+"), ord("z") + 1)

# Interpolation weight of the character-class estimate in each transition probability.
_CLASS_SHARE = 0.4

_PAGE_CHARACTERS = 1024
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of each character transition in random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token. Positive means it is more likely under the random-string model."""
        lookup_table = collection_literal(self.log_ratios, "array<double>")

        def get_log_ratio(pair: Column) -> Column:
            first, second = (
                F.ascii(substring(pair, pos, 1)) - _CODE_POINTS.start for pos in (1, 2)
            )
            return lookup_table[first * len(_CODE_POINTS) + second]

        return total(transform(_transitions(token), get_log_ratio))


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train on the character transitions in the `sample` column, labelled by boolean `is_random`.

    Rows with a null in either column are skipped. A model trained on no rows flags no tokens.
    """
    transitions_df = samples.select(
        col("is_random").cast("boolean"),
        explode(_transitions(col("sample"))).alias("pair"),
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, pair, count in (
        transitions_df.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][pair] = count
    random_logp = _log_probabilities(counts[True])
    ordinary_logp = _log_probabilities(counts[False])
    pairs = (
        chr(first) + chr(second) for first in _CODE_POINTS for second in _CODE_POINTS
    )
    return SecretModel(
        tuple(
            round(random_logp.get(p, 0.0) - ordinary_logp.get(p, 0.0), 3) for p in pairs
        )
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, threshold: float = 8.0
) -> DataFrame:
    """Append `secrets`: spans of `kind`, `start` and exclusive `end`, in zero-based code points.

    The kinds are `assign` (a secret's name together with a value of 12 or more characters),
    `access`, `hex`, and `random` (a token of 16 or more characters with a log-likelihood ratio
    above `threshold`). Spans sort by start, then kind in that order. Different kinds may overlap.

    Null or empty text has no spans, and there is no length limit. Rows are scanned independently,
    so ids may be null or duplicated. An existing `secrets` column is replaced, and empty input
    gives empty output.
    """
    kinds = lit([*PATTERN_KINDS, RANDOM_KIND])

    def label_span(span: Column) -> Column:
        offsets = (span[name].alias(name) for name in ("start", "end"))
        return struct(kinds[span["rank"]].alias("kind"), *offsets)

    spans = _find_all_spans(coalesce("text", lit("")), model, threshold)
    return with_struct_fields(
        docs, struct(transform(spans, label_span).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 8.0,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Redact the spans `find_secrets` detects in `text`. Overlapping spans share one placeholder.

    All rows are kept, null text stays null, and other columns are unchanged.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _replace(text, spans, placeholder)).otherwise(text)

    return docs.withColumn("text", let(_find_all_spans(text, model, threshold), redact))


def _transitions(token: Column) -> Column:
    return regexp_extract_all(token, lit(f"(?=({_TOKEN_CHARACTER}{{2}}))"))


def _log_probabilities(counts: Counter) -> dict[str, float]:
    """Compute character transition log probabilities, smoothed by character class."""
    log_probs = {}
    for src in _CHARACTER_CLASSES:
        class_counts = {
            dst: 1 + sum(counts[a + b] for a in src for b in dst)
            for dst in _CHARACTER_CLASSES
        }
        priors = {
            b: n / sum(class_counts.values()) / len(dst)
            for dst, n in class_counts.items()
            for b in dst
        }
        for a in src:
            n_transitions = sum(counts[a + b] for b in priors)
            for b, prior in priors.items():
                bigram_prob = (counts[a + b] + prior) / (n_transitions + 1)
                log_probs[a + b] = math.log(
                    _CLASS_SHARE * prior + (1 - _CLASS_SHARE) * bigram_prob
                )
    return log_probs


def _find_all_spans(text: Column, model: SecretModel, threshold: float) -> Column:
    """Return the sorted spans from all detectors, each with its detector's index as `rank`."""

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    detectors = (
        (_ASSIGNMENT, has_long_value),
        (_ACCESS_KEY, lambda match: lit(True)),
        (_HEX, lambda match: lit(True)),
        (_TOKEN, lambda match: model.log_likelihood_ratio(match) > threshold),
    )
    return sort_array(
        concat(
            *(
                _find_pattern_spans(text, *detector, rank)
                for rank, detector in enumerate(detectors)
            )
        )
    )


def _find_pattern_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], rank: int
) -> Column:
    """Locate the matches that satisfy `predicate`, using a prefix sum of match and gap lengths."""

    def evaluate_match(match: Column) -> Column:
        return struct(length(match).alias("size"), predicate(match).alias("accepted"))

    def locate_matches(matches: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = (end - matches[i]["size"]).alias("start")
            span = struct(start, lit(rank).alias("rank"), end.alias("end"))
            return when(matches[i]["accepted"], span)

        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + match["size"]
        )
        spans = transform(prefix_scan(lengths, lambda a, b: a + b), build_span)
        any_accepted = exists(matches, lambda match: match["accepted"])
        accepted_spans = F.filter(spans, lambda span: span.isNotNull())
        return when(any_accepted, accepted_spans).otherwise(array().cast(_SPANS_TYPE))

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match),
        locate_matches,
    )


def _replace(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the sorted spans by joining the text between them with the placeholder.

    Spark resolves a character offset by scanning the string from its start. Splitting the text into
    fixed-size pages first avoids rescanning all of it for every secret.
    """

    def join_gaps(precomputed: Column) -> Column:
        pages = precomputed["pages"]
        running_max_ends = precomputed["reached"]

        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                floor(pos / _PAGE_CHARACTERS).cast("int") for pos in (start, end)
            )
            page_text = concat_ws(
                "", F.slice(pages, first_page + 1, last_page - first_page + 1)
            )
            return substring(page_text, start % _PAGE_CHARACTERS + 1, end - start)

        def get_gap_before(end: Column, i: Column) -> Column:
            start = coalesce(get(running_max_ends, i - 1), lit(0))
            return when(end >= start, slice_text(start, end))

        gap_ends = concat(spans["start"], array(length(text)))
        return array_join(transform(gap_ends, get_gap_before), placeholder)

    pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0)
    running_max_ends = prefix_scan(spans["end"], greatest)
    return let(
        struct(pages.alias("pages"), running_max_ends.alias("reached")), join_gaps
    )
