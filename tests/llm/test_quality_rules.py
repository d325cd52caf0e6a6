import random
import re
from collections import Counter

from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    length,
    lit,
    md5,
    raise_error,
    sequence,
)

from casemart.llm import queries
from casemart.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    apply_rules,
    evaluate_quality,
    order_rules,
)
from casemart.llm.tables import read_corpus_table
from tests.llm import corpora
from tests.llm.corpora import collect_row_counts, documents, random_prose, split_words

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    rows = corpora.make_edge_case_documents()
    rows += [
        (i, "".join(rng.choices(["a ", "a ", "# ", "b\n", "\n"], k=i)))
        for i in range(120)
    ]
    result = evaluate_quality(
        corpora.with_conflicting_columns(documents(spark, rows)), report=METRIC_COLUMNS
    )
    assert collect_row_counts(result, "doc_id", *METRIC_COLUMNS) == Counter(
        (i, *compute_expected_metrics(text)) for i, text in rows
    )
    assert result.columns.count("kept") == 1
    assert collect_row_counts(result.where(col("text").isNull()), "rejected_by") == {
        ("too_short",): 2
    }


def test_each_rule_rejects_its_violation_regardless_of_order(spark):
    rng = random.Random(0)

    def make_lines(template):
        return "\n".join(template.format(random_prose(rng, 12)) for _ in range(5))

    text_by_rule = {
        None: f"Menu\n{random_prose(rng, 18)}...\nMenu",
        "too_short": random_prose(rng, 19),
        "word_length": random_prose(rng, 30).replace("w", "w" * 16),
        "symbols": random_prose(rng, 30) + "####",
        "duplicate_lines": "Menu\n" * 4 + make_lines("{}"),
        "repeated_passages": f"{random_prose(rng, 10)} " * 2 + random_prose(rng, 40),
        "echoed_words": " ".join(
            f"{word} {word}" for word in random_prose(rng, 15).split()
        ),
        "bullet_lines": make_lines(" - {}"),
        "ellipsis_lines": make_lines("{}... "),
        "letterless_words": random_prose(rng, 20)
        + " "
        + random_prose(rng, 10).replace("w", ""),
    }
    docs = documents(spark, list(enumerate(text_by_rule.values())))
    expected = Counter(
        (i, rule_name, rule_name is None) for i, rule_name in enumerate(text_by_rule)
    )
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert (
            collect_row_counts(
                apply_rules(docs, rules), "doc_id", "rejected_by", "kept"
            )
            == expected
        )


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "fails", ("text",), lambda text: raise_error(text).cast("boolean")
    )
    result = apply_rules(
        documents(spark, [(1, "short")]), [DEFAULT_RULES[0], raising_rule]
    )
    assert result.first().rejected_by == "too_short"
    corpora.assert_no_python_or_key_shuffle(result)


def test_rules_are_ordered_by_rejection_rate_per_unit_cost(spark):
    def slow_predicate(text):
        digest = aggregate(sequence(lit(1), lit(8000)), text, lambda acc, _: md5(acc))
        return (length(digest) > 0) & (text < "060")

    rules = [
        Rule("idle", ("text",), lambda text: text == "never"),
        Rule("slow", ("text",), slow_predicate),
        Rule("quick", ("text",), lambda text: text < "050"),
    ]
    estimates = order_rules(
        documents(spark, [(i, f"{i:03}") for i in range(100)]), rules
    )
    assert [(e.rule.name, e.selectivity) for e in estimates] == [
        ("quick", 0.5),
        ("slow", 0.2),
        ("idle", 0.0),
    ]


def test_keeps_high_quality_and_rejects_most_low_quality_documents(spark, sample_dir):
    labelled = queries.quality_verdicts(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.93 and pass_rates[0] < 0.35


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, []), report=METRIC_COLUMNS).count() == 0
