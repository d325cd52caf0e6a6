import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.mix_schedule import Schedule, permute_indices
from casemart.llm.source_mixing import (
    allocate_capped_shares,
    cyclic_weights,
    mix_sources,
)
from tests.llm import corpora
from tests.llm.corpora import collect_row_counts, documents, split_words


def make_traceable_documents():
    """Build documents in which each word encodes its document id and position."""
    rng = random.Random(0)
    sources = rng.choices(["a", "B", "é", "", None], [10, 5, 1, 3, 3], k=120)
    return [
        (i, "\n ".join(f"{i}.{j}" for j in range(rng.randrange(70))), source)
        for i, source in enumerate(sources)
    ]


def assert_targets_are_met(usage):
    totals = usage.groupBy("source", "source_size", "target").agg(
        F.sum("size"), F.sum("taken")
    )
    for _, source_size, target, size, sampled in totals.collect():
        assert size == source_size and abs(sampled - target) <= 0.5
    assert usage.where("taken > 3 * size").isEmpty()


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    shares = allocate_capped_shares(
        100, np.array([1.0, 2, 3, 1, 0]), np.array([300, 30, 12, 0, 9])
    )
    assert shares.tolist() == [58, 30, 12, 0, 0]
    assert allocate_capped_shares(100, np.ones(2), np.array([3, 6])).tolist() == [3, 6]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (2**60, 2**61)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or (first != second).mean() > 0.7


def test_multinomial_shard_counts_sum_to_totals_and_are_independent_of_shard_range():
    sizes = np.array([250_000, 150_000, 100_007])
    schedule = Schedule(sizes, sizes, block_tokens=1, shard_blocks=100, seed=3)

    def get_shard_counts(shards):
        return [
            counts
            for _, _, counts in schedule.deal(shards, 0, 0 * sizes, schedule.draws)
        ]

    counts = np.array(get_shard_counts(range(5001)))
    assert (counts.sum(axis=0) == sizes).all() and (
        counts[:-1].sum(axis=1) == 100
    ).all()
    assert counts[:-1].var(axis=0) == pytest.approx([25, 21, 16], rel=0.15)
    assert (np.array(get_shard_counts(range(4090, 4100))) == counts[4090:4100]).all()


def test_blocks_documents_and_usage_have_consistent_tokens(many_tasks):
    rows = make_traceable_documents()
    mix = mix_sources(
        documents(many_tasks, rows), cyclic_weights, block_tokens=16, shard_blocks=10
    )
    usage = mix.usage()
    blocks = mix.blocks().collect()
    assert_targets_are_met(usage)
    targets = dict(usage.select("source", "target").collect())
    assert [targets[s] / targets[""] for s in ("B", "a", None)] == pytest.approx(
        [2, 3, 2]
    )

    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert token_counts == Counter(
        w for row in mix.documents().collect() for w in split_words(row.text)
    )
    tokens_per_doc = Counter(
        int(token.split(".")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == +Counter(dict(usage.select("doc_id", "taken").collect()))
    assert sorted(10 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert max(Counter(b.source for b in blocks if len(b.tokens) != 16).values()) <= 3
    assert all(
        rows[int(t.split(".")[0])][2] == b.source for b in blocks for t in b.tokens
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_usage(partitions, seed):
        docs = documents(spark, make_traceable_documents(), partitions)
        mix = mix_sources(
            docs, {"a": 1, None: 1}, budget=0.5, block_tokens=16, seed=seed
        )
        return collect_row_counts(mix.usage(), "doc_id", "taken")

    assert (
        collect_usage(1, seed=0) == collect_usage(5, seed=0) != collect_usage(5, seed=1)
    )


def test_single_epoch_preserves_edge_case_rows(spark):
    rows = corpora.make_edge_case_documents()
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs, cyclic_weights)
    expected_usage = Counter(
        (i, len(split_words(text)), len(split_words(text))) for i, text in rows
    )
    assert collect_row_counts(mix.usage(), "doc_id", "size", "taken") == expected_usage
    assert mix.documents().dtypes == docs.dtypes
    assert collect_row_counts(mix.documents(), "doc_id", "text") == Counter(
        r for r in rows if split_words(r[1])
    )


def test_sample_corpus_meets_targets(spark, sample_dir):
    assert_targets_are_met(queries.source_mix(spark, sample_dir))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ", "a")]])
def test_tables_without_words(spark, rows):
    mix = mix_sources(documents(spark, rows), cyclic_weights)
    assert collect_row_counts(mix.usage(), "target", "taken") == Counter(
        [(0.0, 0)] * len(rows)
    )
    assert mix.blocks().count() == 0
