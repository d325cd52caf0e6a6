"""Test the distributed operators that replace single-task steps, using multi-partition inputs."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby, pairwise, permutations
from unittest import mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from casemart.operators.components import connected_components
from casemart.operators.cosine import find_similar_vectors
from casemart.operators.history import build_scd2_versions, with_adjacent_timestamps
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import number_rows, range_slices, with_running_totals
from tests.support import (
    assert_same_rows,
    make_df,
    group_rows,
    get_executed_plan,
    rows_of,
    session_with_settings,
    sort_rows,
    utc,
)


@pytest.fixture
def draw():
    return random.Random(3)


def test_row_numbers_are_consecutive_and_in_code_point_order(many_tasks, draw):
    names = sorted({"", "Z", "b", "Ó", "ｚ", "😀", *(f"n{n}" for n in range(3000))})
    shuffled = [(name,) for name in draw.sample([None, *names], len(names) + 1)]
    numbered_df = number_rows(
        make_df(many_tasks, shuffled, "name string"), ["name"], "key"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows_of(numbered_df) == [
        (name, key) for key, name in enumerate([None, *names], 1)
    ]


def test_row_numbers_restart_for_each_group(many_tasks):
    rows = [
        (group, n)
        for group, size in (("a", 3), ("b", 500), ("c", 1))
        for n in range(size)
    ]
    df = make_df(many_tasks, rows, "kind string, n int")
    numbered_df = number_rows(df, ["n"], "key", restart_on="kind")
    assert rows_of(numbered_df) == [(group, n, n + 1) for group, n in rows]


def test_running_totals_span_partitions_for_skewed_group(many_tasks, draw):
    groups = [None, "hot", "hot", "hot", "a", "z"]
    rows = sort_rows(
        (draw.choice(groups), n, draw.randrange(-3, 9)) for n in range(2000)
    )
    expected = []
    for _, members in groupby(rows, lambda row: row[0]):
        members = list(members)
        expected += [
            (*row, total)
            for row, total in zip(members, accumulate(r[2] for r in members))
        ]
    df = make_df(many_tasks, rows, "kind string, n int, amount int")
    totals_df = with_running_totals(
        df, ["n"], {"total": col("amount")}, within=["kind"]
    )
    assert rows_of(totals_df) == expected


def test_adjacent_timestamps_skip_duplicates_and_span_partitions(many_tasks):
    start, expected = utc("2026-01-01"), []
    for key, length in enumerate([1, 2, 900, 3, 200]):
        times = [
            None,
            *(start + timedelta(microseconds=n) for n in range(length)),
            None,
        ]
        expected += [
            (key, times[n + 1], times[n], times[n + 2]) for n in range(length)
        ] * 2
    df = make_df(many_tasks, [row[:2] for row in expected], "key int, at timestamp_ltz")
    assert rows_of(with_adjacent_timestamps(df, "key", "at")) == sort_rows(expected)


@pytest.mark.parametrize("chance_of_change", [0.0, 0.002, 0.5])
def test_scd2_versions_for_history_spanning_partitions(
    many_tasks, draw, chance_of_change
):
    rows, expected = [], []
    for key, length in enumerate([3, 1, 1500, 2, 2, 400, 1]):
        state, history = None, []
        for ts in range(length):
            state = (
                draw.choice([None, "a", "b"])
                if draw.random() < chance_of_change
                else state
            )
            history.append((key, ts, state))
        starts = [next(run) for _, run in groupby(history, lambda row: row[2])]
        ends = [*(row[1] for row in starts[1:]), None]
        expected += [
            (key, n + 1, value, ts, ends[n]) for n, (_, ts, value) in enumerate(starts)
        ]
        rows += history + [(key, ts, None) for _, ts, _ in history[::7]]
    history_df = make_df(many_tasks, rows, "key int, at int, value string")
    assert rows_of(build_scd2_versions(history_df, "key", "at", ["value"])) == expected


def test_only_long_histories_are_range_partitioned(many_tasks):
    rows, expected = [], []
    for key, length in enumerate([2, 1200, 1300, 40, 1100, 1]):
        rows += [(key, ts, "ab"[ts // 500 % 2]) for ts in range(length)] * 2
        starts = [*range(0, length, 500), None]
        expected += [
            (key, n + 1, "ab"[n % 2], *period)
            for n, period in enumerate(pairwise(starts))
        ]
    history_df = make_df(many_tasks, rows, "key int, at int, value string")
    with mock.patch(
        "casemart.operators.history.range_slices", wraps=range_slices
    ) as slices_spy:
        assert (
            rows_of(build_scd2_versions(history_df, "key", "at", ["value"])) == expected
        )
    assert rows_of(slices_spy.call_args.args[0].select("key").distinct()) == [
        (1,),
        (2,),
        (4,),
    ]


def test_scd2_versions_with_nulls_duplicates_and_conflicts(spark):
    # Synthetic data: null keys form a single entity, and null timestamps sort first.
    rows = [
        (None, 1, "a"),
        (None, 2, "a"),
        (None, 3, None),
        ("x", None, "a"),
        ("x", 1, ""),
    ]
    rows += [("x", 1, None), ("x", 2, "b"), ("x", 2, "a"), ("x", 3, ""), ("", 1, None)]
    history_df = make_df(spark, rows * 2, "key string, at int, value string")
    assert rows_of(build_scd2_versions(history_df, "key", "at", ["value"])) == [
        (None, 1, "a", 1, 3),
        (None, 2, None, 3, None),
        ("", 1, None, 1, None),
        ("x", 1, "a", None, 1),
        ("x", 2, "", 1, 2),
        ("x", 3, "b", 2, 3),
        ("x", 4, "", 3, None),
    ]
    assert build_scd2_versions(history_df.limit(0), "key", "at", ["value"]).isEmpty()


def test_lookup_join_on_large_table_distributes_skewed_and_null_keys(many_tasks):
    keys = [7] * 8000 + [None] * 4000 + [-1] * 4000 + list(range(8000))
    df = make_df(many_tasks, [(key,) for key in keys], "key int").repartition(64)
    names = {key: f"name {key}" if key % 5 else None for key in range(6000)}
    lookup_df = make_df(
        many_tasks, [*names.items(), (None, "null member")], "key int, name string"
    )

    joined_df = lookup_join(df, lookup_df, ["key"])
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    joined_rows = rows_of(joined_df.withColumn("task", spark_partition_id()))
    assert [row[:2] for row in joined_rows] == sort_rows(
        (key, names.get(key)) for key in keys
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(keys) / 4


def test_lookup_join_broadcasts_small_table(spark):
    session = session_with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = make_df(session, [(1, "one")], "id bigint, name string")
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(session.range(10**9), lookup_df, ["id"])
    )


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_resolve_long_chains(spark, draw, links_per_task):
    nodes = draw.sample(range(-500, 500), 260)
    chain = nodes[:120]
    star = nodes[120:200]
    pairs = list(zip(nodes[200::2], nodes[201::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    components = (chain, star, *pairs)
    expected = [
        (node, min(members))
        for members in components
        for node in members
        if node > min(members)
    ]
    edges_df = make_df(spark, draw.sample(edges, len(edges)), "a bigint, b bigint")
    assert rows_of(connected_components(edges_df, links_per_task)) == sorted(expected)


@pytest.mark.parametrize("tile_vectors", [70, 1024])
def test_similar_vectors_match_brute_force(spark, draw, tile_vectors):
    counts = [
        {draw.randrange(40): draw.randrange(1, 4) for _ in range(n % 5)}
        for n in range(150)
    ]
    vectors = [{key: v[key] / math.hypot(*v.values()) for key in v} for v in counts]
    pairs = [
        (left, right, sum(a[key] * b[key] for key in shared), len(shared))
        for (left, a), (right, b) in permutations(enumerate(vectors), 2)
        if (shared := a.keys() & b.keys())
    ]
    entries = [
        (n, *entry) for n, vector in enumerate(vectors) for entry in vector.items()
    ]
    vectors_df = make_df(spark, entries, "vector bigint, feature int, weight double")

    def find_pairs(**kwargs):
        return rows_of(
            find_similar_vectors(
                vectors_df, len(vectors), 6, tile_vectors=tile_vectors, **kwargs
            )
        )

    assert_same_rows(
        find_pairs(least=0.5), [pair for pair in pairs if round(pair[2], 9) >= 0.5]
    )
    ranked = group_rows(
        sorted(pairs, key=lambda pair: -round(pair[2], 9)), lambda pair: pair[0]
    )
    nearest = [
        (*pair, n)
        for matches in ranked.values()
        for n, pair in enumerate(matches[:3], 1)
    ]
    assert_same_rows(find_pairs(nearest=3), nearest)
