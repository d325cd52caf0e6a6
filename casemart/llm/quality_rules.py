"""Rule-based quality filtering as a short-circuit cascade of native Spark expressions.

A document is kept if no rule rejects it, so rules can run in any order and stop at the first
rejection. `order_rules` profiles the rules on a sample and sorts them by rejections per unit cost;
`apply_rules` compiles them into one CASE expression. Order never affects which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from casemart.llm.frames import bounded_sample, let, total, with_struct_fields
from casemart.llm.words import WORD_PATTERN, extract_words
from casemart.workspace import checkpoint_eagerly

REPEAT_WINDOW = 8
SAMPLE_ROWS = 1000


def _lines_with_words(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda entries: size(entries) - size(array_distinct(entries)))


def _build_ngrams(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Build one value per word n-gram by combining adjacent n-grams, doubling n on each pass."""

    def combine_halves(halves: Column, length: int) -> Column:
        count = size(halves) - length
        return zip_with(
            F.slice(halves, 1, count), F.slice(halves, length + 1, count), combine
        )

    ngrams, length = words, 1
    while length < REPEAT_WINDOW:
        ngrams = let(ngrams, lambda halves: combine_halves(halves, length))
        length *= 2
    return ngrams


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams. A hash check lets most texts skip the exact comparison."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), ngram_size)
        )
        return total(increments, "int")

    ngram_size = lit(REPEAT_WINDOW)
    ngrams = transform(
        _build_ngrams(words, lambda left, right: concat_ws(" ", left, right)),
        lambda ngram, start: struct(ngram.alias("words"), start.alias("start")),
    )
    return (
        when(size(words) <= ngram_size, 0)
        .when(
            _count_duplicates(_build_ngrams(words, lambda a, b: xxhash64(a, b))) == 0, 0
        )
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _count_consecutive_duplicates(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _make_match_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: regexp_count(text, lit(pattern))


# Measures available to rules, each a function of a document's text and words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: F.length(concat_ws("", words)),
    "n_symbols": _make_match_counter("[#*$%&|<>]"),
    "n_lines": lambda text, words: size(_lines_with_words(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_lines_with_words(text)),
    "n_repeat_words": lambda text, words: _count_repeated_ngram_words(words),
    "n_echoed_words": lambda text, words: _count_consecutive_duplicates(words),
    "n_bullet_lines": _make_match_counter(r"(?md)^[ \t]*+[-*•‣◦][ \t]"),
    "n_ellipsis_lines": _make_match_counter(r"(?md)(\.\.\.|…)[ \t\r]*+$"),
    "n_letterless_words": _make_match_counter(r"(?:^|\s)[^\s\p{L}]++(?!\S)"),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the `rejects` predicate is true for the named measures; null passes.

    `measures` may include `text` and `words` as well as the keys of `MEASURES`.
    """

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    """Build a rule that rejects documents where one measure exceeds `max_percent` of another.

    A single occurrence never triggers the rule, however short the document.
    """
    return Rule(
        name,
        (numerator, denominator),
        lambda n, n_total: (n > 1) & (100 * n > max_percent * n_total),
    )


# Based on Rae et al., "Scaling Language Models" (2021), excluding the English-specific rules.
DEFAULT_RULES = (
    Rule("too_short", ("n_words",), lambda n_words: n_words < 20),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, n: ~chars.between(2 * n, 15 * n),
    ),
    make_ratio_rule("symbols", "n_symbols", "n_words", 10),
    make_ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", 30),
    make_ratio_rule("repeated_passages", "n_repeat_words", "n_words", 30),
    make_ratio_rule("echoed_words", "n_echoed_words", "n_words", 30),
    make_ratio_rule("bullet_lines", "n_bullet_lines", "n_lines", 90),
    make_ratio_rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", 30),
    make_ratio_rule("letterless_words", "n_letterless_words", "n_words", 30),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost in `seconds` on the sample, and its rejection rate on rows that reach it."""

    rule: Rule
    seconds: float
    selectivity: float


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Order the rules using a sample, then run `apply_rules` on all documents."""
    estimates = order_rules(docs, rules, report, sample_rows)
    return apply_rules(docs, [estimate.rule for estimate in estimates], report)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Append the measures named in `report`, `rejected_by` (the first failed rule) and `kept`.

    Reported measures are computed once per row; others only for rows that reach their rule. Null
    text is treated as empty, and there is no length limit. Rows are evaluated independently, so ids
    may be null or duplicated. Same-named columns are replaced, and empty input gives empty output.
    """

    def build_result(precomputed: Column) -> Column:
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in rules:
            case_expr = case_expr.when(
                _evaluate_rule(rule, precomputed, report), rule.name
            )
        report_columns = [precomputed[name].alias(name) for name in report]
        return let(
            case_expr,
            lambda reason: struct(
                *report_columns,
                reason.alias("rejected_by"),
                reason.isNull().alias("kept")
            ),
        )

    return with_struct_fields(docs, let(_precompute_measures(report), build_result))


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Greedily order rules by rejections per second, measured on at most `sample_rows` documents.

    A rule's rejections exclude rows already rejected by earlier rules, and its cost excludes
    reported measures. Rules that reject no additional rows come last, cheapest first.
    """
    sample = bounded_sample(docs.select("doc_id", "text"), ["doc_id"], sample_rows)
    sample = checkpoint_eagerly(
        sample.select(_precompute_measures(report).alias("known"))
    )
    predicates = [_evaluate_rule(rule, col("known"), report) for rule in rules]
    outcome_counts = sample.groupBy(array(*predicates)).count().collect()

    def time_predicate(predicate: Column) -> float:
        count_df = sample.agg(count_if(predicate))
        start_time = time.perf_counter()
        count_df.collect()
        return time.perf_counter() - start_time

    # Costs below 10% of the baseline job time are noise, so treat them as equal.
    baseline = min(time_predicate(col("known.text") == "") for _ in range(2))
    costs = {
        i: max(time_predicate(predicate) - baseline, baseline / 10)
        for i, predicate in enumerate(predicates)
    }

    estimates = []
    while costs:
        n_rejected = {
            i: sum(count for fails, count in outcome_counts if fails[i]) for i in costs
        }
        best = max(costs, key=lambda i: (n_rejected[i] / costs[i], -costs[i]))
        n_remaining = max(sum(count for _, count in outcome_counts), 1)
        estimates.append(
            RuleEstimate(rules[best], costs.pop(best), n_rejected[best] / n_remaining)
        )
        outcome_counts = [
            (fails, count) for fails, count in outcome_counts if not fails[best]
        ]
    return estimates


def _precompute_measures(report: Sequence[str]) -> Column:
    """Build the struct of text, words and reported measures computed before any rule runs."""
    text = coalesce("text", lit(""))

    def build_struct(words: Column) -> Column:
        report_columns = (
            MEASURES[name](text, words).cast("bigint").alias(name) for name in report
        )
        return struct(text.alias("text"), words.alias("words"), *report_columns)

    return let(extract_words(text), build_struct)


def _evaluate_rule(rule: Rule, precomputed: Column, report: Sequence[str]) -> Column:
    def resolve_measure(name: str) -> Column:
        if name in ("text", "words", *report):
            return precomputed[name]
        return MEASURES[name](precomputed["text"], precomputed["words"]).cast("bigint")

    return rule.rejects(*map(resolve_measure, rule.measures))
