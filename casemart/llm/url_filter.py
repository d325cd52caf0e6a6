"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Features,
scores and rules are Spark expressions and the weights are a fixed-size literal, so filtering runs
in a single pass without a shuffle or a Python worker.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    exp,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from casemart.llm.arrays import counts_to_row_indices
from casemart.llm.frames import (
    bounded_sample,
    collection_literal,
    let,
    total,
    with_struct_fields,
)
from casemart.llm.logistic import Sparse, fit_logistic
from casemart.llm.words import ascii_lower

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = ascii_lower(lit(f".{self.host}"))
        return concat(lit("."), host).endswith(host_suffix) & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights (one per n-gram hash bucket) and bias, as log odds of blocking."""

    weights: tuple[float, ...]
    bias: float

    def probability(self, host: Column, path: Column) -> Column:
        weights = collection_literal(self.weights, "array<double>")
        buckets = _features(host, path, len(self.weights))
        log_odds = self.bias + total(transform(buckets, lambda bucket: weights[bucket]))
        return 1 / (1 + exp(-log_odds))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 1 << 15,
    penalty: float = 1.0,
) -> UrlModel:
    """Fit the classifier on at most `max_examples` rows of `url` and boolean `blocked`.

    Rows with a null in either column are skipped. With no training rows, every URL scores 0.5.
    """
    valid_urls = labelled_urls.select("url", col("blocked").cast("boolean")).dropna()
    url = col("url")
    sample = bounded_sample(valid_urls, ["url", "blocked"], max_examples)
    examples = sample.select(
        _features(extract_host(url), extract_path(url), n_buckets), "blocked"
    ).collect()

    counts = np.array([len(features) for features, _ in examples], int)
    columns = np.fromiter(
        chain.from_iterable(features for features, _ in examples), int
    )
    labels = np.array([label for _, label in examples], float)
    matrix = Sparse(
        counts_to_row_indices(counts), columns, 1.0, (len(examples), n_buckets)
    )
    weights, biases = fit_logistic(matrix, np.stack([1 - labels, labels]), penalty)
    return UrlModel(
        tuple((weights[1] - weights[0]).round(4).tolist()), float(np.diff(biases)[0])
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the model's `block_probability` for each `url`.

    The longest matching rule applies, with ties broken by list order. If no rule matches, `rule` is
    null and the URL is blocked when its probability exceeds `threshold`.

    A null URL, or one without `://`, has an empty host and path. There is no limit on URL length.
    Rows are classified independently, so ids may be null or duplicated. Existing columns with the
    output names are replaced, and empty input yields empty output.
    """

    def classify_url(url_parts: Column) -> Column:
        host, path = url_parts["host"], url_parts["path"]
        matched_rule = when(lit(False), lit(None).cast("array<string>"))
        for rule in sorted(rules, key=lambda rule: -len(rule.name)):
            matched_rule = matched_rule.when(
                rule.fits(host, path), lit([rule.name, rule.verdict])
            )

        def build_result(probability: Column) -> Column:
            predicted = when(probability > threshold, BLOCK).otherwise(ALLOW)
            return struct(
                host.alias("host"),
                path.alias("path"),
                matched_rule[0].alias("rule"),
                coalesce(matched_rule[1], predicted).alias("verdict"),
                probability.alias("block_probability"),
            )

        return let(model.probability(host, path), build_result)

    url = col("url")
    url_parts = struct(extract_host(url).alias("host"), extract_path(url).alias("path"))
    return with_struct_fields(pages, let(url_parts, classify_url))


def _features(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams, namespaced by host or path."""

    def hash_ngrams(namespace: Column, text: Column) -> Column:
        padded = concat(lit("^"), text, lit("$"))
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_LENGTHS
        )
        return transform(
            concat(*ngrams), lambda ngram: pmod(F.hash(namespace, ngram), n_buckets)
        )

    return array_union(
        hash_ngrams(lit("host"), host), hash_ngrams(lit("path"), ascii_lower(path))
    )
