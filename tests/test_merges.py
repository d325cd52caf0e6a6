"""Check that merges and appends handle interruptions, replays and out-of-order batches."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casemart.operators.cleaning import clean, with_parsed_timestamp
from casemart.operators.star import DIM_AGENCY, FACT_TABLE
from casemart.plans import merges, star_store
from casemart.queries import merging
from casemart.queries.modelling import copy_published_star
from casemart.sources import files, folding_table, tables
from casemart.sources.dataset import read_published_star, raw_cases
from casemart.sources.folding_table import SegmentedTable
from casemart.sources.merge_table import MergeTable
from casemart.sources.tables import (
    append_batch_idempotent,
    is_from_batch,
    read_table,
    replace_table,
)
from tests import odd_data
from tests.support import (
    assert_same_rows,
    make_raw_case,
    run_reference_query,
    make_df,
    get_executed_plan,
    rows_of,
    stopped_at,
    make_table_df,
    utc,
)


def add_up(kept, incoming):
    return kept.unionByName(incoming).groupBy("key").agg(F.sum("n").alias("n"))


def test_interrupted_append_is_not_visible_and_retry_is_idempotent(spark, tmp_path):
    df = spark.range(0, 40, numPartitions=4)
    base_dir = str(tmp_path)
    with stopped_at(files, "write_text"):
        append_batch_idempotent(df, base_dir, "table", "a/b é")
    assert read_table(spark, base_dir, "table", "id bigint").isEmpty()
    append_batch_idempotent(df, base_dir, "table", "a/b é")
    append_batch_idempotent(df, base_dir, "table", "a/b é")
    append_batch_idempotent(spark.range(40, 42), base_dir, "table", "a")
    result_df = read_table(spark, base_dir, "table").withColumn(
        "first", is_from_batch("a/b é")
    )
    assert rows_of(result_df) == [(n, n < 40) for n in range(42)]


@pytest.mark.parametrize("name", ["", "..", "a/../.."])
def test_rejects_empty_and_path_traversal_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a table name"):
        replace_table(spark.range(1), str(tmp_path / "lake" / "layer"), name)


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "totals", buckets=4)
    batch = make_df(spark, [(key, 1) for key in (None, *range(9))], "key int, n bigint")
    table.merge(batch, ["key"], add_up, 0)
    with stopped_at(files, "write_text"):
        table.merge(batch, ["key"], add_up, 1)
    # Simulate a manifest truncated mid-write.
    (tmp_path / "totals" / "_manifest.0.json").write_text('{"buckets": 4, "vers')
    assert {row.n for row in rows_of(table.read())} == {1}

    for batch_id in (1, 1, 0, "extra", "extra"):
        table.merge(batch, ["key"], add_up, batch_id)
    assert rows_of(table.read()) == [(key, 3) for key in (None, *range(9))]


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "totals", buckets=8)
    table.merge(
        make_df(spark, [(key, 1) for key in range(99)], "key int, n bigint"),
        ["key"],
        add_up,
    )
    initial_files = set(table.read().inputFiles())
    reopened = MergeTable(spark, str(tmp_path), "totals")
    reopened.merge(make_df(spark, [(5, 1)], "key int, n bigint"), ["key"], add_up)
    assert (
        len(
            {
                Path(file).parent
                for file in set(table.read().inputFiles()) - initial_files
            }
        )
        == 1
    )
    assert rows_of(table.read()) == [(key, 1 + (key == 5)) for key in range(99)]


def test_small_batches_are_compacted_without_rewriting_large_segment(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def make_batch(row_count):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "id AS key", "1L AS n"
        )

    table = SegmentedTable(spark, str(tmp_path), "totals", sum_by_key)
    table.add(make_batch(50_000))
    initial_files = set(table.read().inputFiles())
    for batch_id in (0, 1, 1, 2, 3, 0):
        table.add(make_batch(10), batch_id)
    with stopped_at(files, "write_text"):
        table.add(make_batch(10), 4)
    assert (
        initial_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 3
    )
    assert rows_of(table.read().groupBy("n").count()) == [(1, 49_990), (5, 10)]


def test_segmented_table_rejects_existing_bucketed_table(spark, tmp_path):
    batch = make_df(spark, [(1, 1)], "key int, n bigint")
    MergeTable(spark, str(tmp_path), "totals", buckets=1).merge(batch, ["key"], add_up)
    with pytest.raises(ValueError, match="another kind"):
        SegmentedTable(spark, str(tmp_path), "totals", lambda df: df).add(batch)


@pytest.mark.parametrize(
    ("merge", "query"),
    [
        (merges.merge_cases, "case_upsert"),
        (merges.merge_file_loads, "file_reload_replace"),
    ],
)
def test_late_and_replayed_loads_produce_same_result(
    spark, odd_dir, tmp_path, merge, query
):
    table = merges.current_cases(spark, str(tmp_path))
    raw = raw_cases(spark, odd_dir)
    if merge is merges.merge_file_loads:
        table = merges.latest_loads(spark, str(tmp_path))
    is_recent = col("_ingested_at").isin(odd_data.TIMESTAMPS[1:5] + ["?"])
    for batch in (raw.where(is_recent), raw.where(~is_recent), raw.where(is_recent)):
        merge(table, batch)
    expected = run_reference_query(odd_dir, query)
    assert_same_rows(
        rows_of(table.read().select(expected.column_names)), rows_of(expected)
    )


def test_case_batches_are_shuffled_only_when_merged(spark, odd_dir):
    with mock.patch.object(
        folding_table, "replace_table", wraps=replace_table
    ) as write_spy:
        cases = merging.case_upsert(spark, odd_dir)
    plans = [
        *(get_executed_plan(call.args[0]) for call in write_spy.call_args_list),
        get_executed_plan(cases),
    ]
    shuffle_counts = [plan.count("Exchange") for plan in plans]
    assert shuffle_counts[:2] == [0, 0] and sum(shuffle_counts) == 1


@pytest.fixture
def repeated_cases(spark):
    # Synthetic data: duplicate rows, null IDs and texts, a conflict and a malformed timestamp.
    rows = [
        make_raw_case(None, assunto="a", _ingested_at="2025-01-01T00:00:00Z"),
        make_raw_case(None, assunto="b", _ingested_at="2025-01-01T00:00:00Z"),
        make_raw_case(1, _ingested_at="2025-02-01T00:00:00Z"),
        make_raw_case(1, assunto="a", _ingested_at="2025-01-01T00:00:00Z"),
        make_raw_case(2, assunto=" ", _ingested_at="?"),
    ]
    january = utc("2025-01-01")
    february = utc("2025-02-01")
    expected = [
        (None, None, None, "b", "none", "none", january, january),
        (1, None, None, None, "none", "none", february, january),
        (2, None, None, "", "none", "none", None, None),
    ]
    return make_table_df(spark, "raw_cases", rows * 2), expected


def test_merge_interrupted_between_batches_leaves_one_row_per_case(
    spark, repeated_cases, tmp_path
):
    table, (raw, expected) = merges.current_cases(spark, str(tmp_path)), repeated_cases
    with stopped_at(files, "write_state", lambda *_: table.additions() == 1):
        merges.merge_cases(table, raw, raw)
    assert rows_of(merges.current_cases(spark, str(tmp_path)).read()) == expected
    merges.merge_cases(table, raw.limit(0), raw)
    assert rows_of(table.read()) == expected


def test_single_or_compacted_segment_is_read_without_shuffle(
    spark, repeated_cases, tmp_path
):
    raw, expected = repeated_cases
    for name, batches in {"lone": [raw], "compacted": [raw.limit(0), raw]}.items():
        table = merges.current_cases(spark, str(tmp_path / name))
        merges.merge_cases(table, *batches)
        assert "Exchange" not in get_executed_plan(table.read())
        assert rows_of(table.read()) == expected


def test_file_reload_preserves_data_files_and_allows_schema_evolution(
    spark, sample_dir, tmp_path
):
    table = merges.latest_loads(spark, str(tmp_path))
    raw = raw_cases(spark, sample_dir)
    merges.merge_file_loads(table, raw.withColumn("old", lit("x")))
    initial_counts = table.read().groupBy("_source_file").count()
    initial_files = table.read().inputFiles()
    (source_file, replaced_count), total = (
        rows_of(initial_counts)[0],
        table.read().count(),
    )

    reload_df = raw.where(col("_source_file") == source_file).limit(1)
    reload_columns = {"_ingested_at": lit("2040-01-01T00:00:00+00:00"), "new": lit("y")}
    merges.merge_file_loads(table, reload_df.withColumns(reload_columns))
    assert set(initial_files) < set(table.read().inputFiles())
    counts = rows_of(table.read().groupBy("old", "new").count())
    assert counts == [(None, "y", 1), ("x", None, total - replaced_count)]


def test_replayed_batch_is_summarized_once(spark, odd_dir, tmp_path):
    summary = MergeTable(spark, str(tmp_path), "summary", buckets=3)
    for _ in range(2):
        merges.initialize_summary(summary, read_published_star(spark, odd_dir))
        merges.merge_into_summary(summary, raw_cases(spark, odd_dir), "june")
    changes = merges.summary_changes(summary.read(), "june")
    assert_same_rows(
        rows_of(changes), rows_of(run_reference_query(odd_dir, "monthly_summary_merge"))
    )


def test_agency_upsert_is_idempotent(spark, odd_dir):
    refined_dir = copy_published_star(spark, odd_dir)
    fact = read_published_star(spark, odd_dir).fact
    first = rows_of(merges.merge_agencies(raw_cases(spark, odd_dir), refined_dir, fact))
    second = rows_of(
        merges.merge_agencies(raw_cases(spark, odd_dir), refined_dir, fact)
    )
    assert any(row.is_new for row in first)
    assert second == [row._replace(is_new=False) for row in first]


def test_star_append_is_idempotent_after_interruptions(spark, odd_dir):
    refined_dir = copy_published_star(spark, odd_dir)
    cases = with_parsed_timestamp(clean(raw_cases(spark, odd_dir)))
    for table in (DIM_AGENCY.table, FACT_TABLE):
        with stopped_at(
            tables, "publish_batch", lambda *args, table=table: table in args
        ):
            star_store.append_to_star(cases, refined_dir, "june")
    star_store.append_to_star(cases, refined_dir, "june")
    star_store.append_to_star(cases, refined_dir, "june")

    star = star_store.open_star(spark, refined_dir)
    fact = star.fact.withColumn("is_new", is_from_batch("june"))
    assert_same_rows(
        rows_of(fact), rows_of(run_reference_query(odd_dir, "star_incremental_append"))
    )
    expected_agencies = rows_of(
        run_reference_query(odd_dir, "dim_agency_upsert").select([0, 1])
    )
    assert rows_of(star.dimensions[DIM_AGENCY]) == expected_agencies
