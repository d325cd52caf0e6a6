import random
from collections import Counter

import pytest

from casemart.llm.exchange import ExchangeLayout
from casemart.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm import corpora
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    apply_random_edits,
    random_prose,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(rows, shingle_words, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + shingle_words]) for i in starts})
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for node in frontier for j in adjacency[node]} - visited:
            visited |= frontier
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(adjacency[i])


def make_near_duplicate_clusters():
    rng = random.Random(0)
    texts = [random_prose(rng, rng.randrange(12), 3) for _ in range(60)]
    for num_words, num_copies in ((30, 10), (90, 80), (400, 12)):
        original = random_prose(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + num_words // 40))
            for _ in range(num_copies)
        ]
    chained_text = random_prose(rng, 200)
    for _ in range(30):
        texts.append(chained_text := apply_random_edits(rng, chained_text, 3))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_matches_brute_force_when_clusters_span_many_bands(spark, length, percent):
    rows = make_near_duplicate_clusters()
    docs = documents(spark, rows)
    layout = ExchangeLayout(20_000, direct_chunks=length**2)
    result = jaccard_components(docs, length, percent / 100, band_sets=7, layout=layout)
    assert collect_row_counts(result, *RESULT_COLUMNS) == Counter(
        brute_force_components(rows, length, percent)
    )


def test_components_match_brute_force_without_link_counting(spark):
    rows = make_near_duplicate_clusters()
    result = jaccard_components(
        documents(spark, rows), 3, 0.9, count_links=False, band_sets=3
    )
    assert collect_row_counts(result, "*") == Counter(
        row[:3] for row in brute_force_components(rows, 3, 90)
    )


def test_handles_edge_cases_and_similarity_exactly_at_threshold(many_tasks):
    words = [f"t{i}" for i in range(102)]
    rows = [(100 + i, " ".join(words[:end])) for i, end in enumerate((102, 92, 82))]
    rows += corpora.make_edge_case_documents()
    result = jaccard_components(
        corpora.with_conflicting_columns(documents(many_tasks, rows)), 3, 0.9
    )
    actual = collect_row_counts(result, *RESULT_COLUMNS)
    assert actual == Counter(brute_force_components(rows, 3, 90))
    assert {(100, 100, 100, 1), (101, 90, 100, 1), (102, 80, 102, 0)} <= set(actual)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rng = random.Random(0)
    first, second, third = (random_prose(rng, 200) for _ in range(3))
    expected = [
        (3, apply_random_edits(rng, first, 2)),
        (6, second),
        (None, third),
        (7, ""),
        (7, ""),
        (8, None),
    ]
    duplicates = [
        (5, first),
        (4, first.upper()),
        (6, second),
        (None, second),
        (None, third),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, duplicates + expected))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(expected)


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
