import math
import random
from collections import Counter

import pytest

from casemart.llm.exchange import ExchangeLayout
from casemart.llm.substring_dedup import remove_duplicate_spans
from tests.llm import corpora
from tests.llm.corpora import documents, random_prose, split_words


def brute_force_dedup(rows, window):
    ranked = [(math.inf if i is None else i, i, split_words(text)) for i, text in rows]
    min_rank = {}
    for rank, _, words in ranked:
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for rank, doc_id, words in ranked:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if min_rank[tuple(words[start : start + window])] < rank:
                removed_positions.update(range(start, start + window))
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words, frozenset(
            removed_positions
        )


def outcome(result):
    for row in result.collect():
        removed_positions = frozenset(
            pos for span in row.repeats for pos in range(span.start, span.end)
        )
        yield row.doc_id, row.n_words, row.n_removed, tuple(
            split_words(row.text)
        ), removed_positions


@pytest.mark.parametrize("window", [1, 4, 13])
def test_matches_brute_force_when_many_contexts_share_anchors(many_tasks, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(400), random_prose(rng, rng.randrange(60), 2))
        for _ in range(200)
    ]
    result = remove_duplicate_spans(
        documents(many_tasks, rows), window, ExchangeLayout(2000, direct_chunks=3)
    )
    assert Counter(outcome(result)) == Counter(brute_force_dedup(rows, window))


def test_detects_passages_at_every_alignment_unless_shorter_than_window(spark):
    rng = random.Random(0)
    rows = []
    for length in (12, 13, 14, 60):
        for offset in range(8):
            passage = random_prose(rng, length)
            for prefix_length in (offset, *range(8)):
                text = f"{random_prose(rng, prefix_length)} {passage} {random_prose(rng, prefix_length % 3)}"
                rows.append((len(rows), text))
    result = remove_duplicate_spans(documents(spark, rows), layout=ExchangeLayout(5000))
    assert Counter(outcome(result)) == Counter(brute_force_dedup(rows, 13))


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_documents()
    result = remove_duplicate_spans(
        corpora.with_conflicting_columns(documents(spark, rows)),
        layout=ExchangeLayout(20_000),
    )
    assert Counter(outcome(result)) == Counter(brute_force_dedup(rows, 13))
    assert result.where("text IS NULL").count() == 2


def test_preserves_whitespace_and_reports_source_of_duplicate_spans(spark):
    rows = [(1, "a b c"), (2, "c d e"), (3, " x\ty a  b\nc d e\nz\n"), (4, "é a b c ")]
    result = {
        row.doc_id: row
        for row in remove_duplicate_spans(documents(spark, rows), 3).collect()
    }
    assert [result[i].text for i in (1, 2, 3, 4)] == [
        "a b c",
        "c d e",
        " x\ty z\n",
        "é ",
    ]
    assert result[3].repeats == [(2, 7, 1)]


def test_texts_are_shuffled_once(spark):
    result = remove_duplicate_spans(documents(spark, [(1, "a b c"), (2, "a b c")]), 3)
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_empty_table(spark):
    assert remove_duplicate_spans(documents(spark, [])).count() == 0
