"""Tests for agency deduplication and load archiving, including interrupted and repeated runs."""

from pathlib import Path

import pytest

from casemart.operators.cleaning import clean, with_parsed_timestamp
from casemart.operators.star import DIM_AGENCY, DIM_TIME, FACT_TABLE
from casemart.plans import star_store
from casemart.plans.star_maintenance import (
    open_archive,
    deduplicate_agencies,
    archive_loads,
)
from casemart.queries import merging
from casemart.queries.modelling import copy_published_star
from casemart.sources import files
from tests.support import (
    make_raw_case,
    run_reference_query,
    rows_of,
    sort_rows,
    stopped_at,
    make_table_df,
    utc,
    write_dataset,
)

# Synthetic agencies: transitively matching typos, a tie, and names that are never merged.
AGENCIES = list(enumerate(["Saúde", "SAUDE", "saudes", "obra", "Obras", "", None], 1))
DAYS = [(day, utc(f"2024-02-0{day}T00:00:00"), 2024, 2, day, day) for day in (1, 2, 3)]
KEYS = [(1, 1), (2, 1), (2, 2), (4, 2), (5, 3), (6, 3), (7, None), (None, 9), (9, 1)]


@pytest.fixture
def refined_dir(spark, tmp_path) -> str:
    fact_rows = [
        (1, agency_key, 1, time_key, "Luz", 1) for agency_key, time_key in KEYS
    ]
    tables = {"pub_fato": fact_rows, "pub_dim_orgao": AGENCIES, "pub_dim_tempo": DAYS}
    return copy_published_star(spark, write_dataset(tmp_path / "data", tables))


def fail_before_copy(table_name: str):
    def is_staged(spark, folder, name, schema=None):
        return name == table_name and folder.endswith("_rewrite")

    return stopped_at(star_store, "read_table", is_staged)


def test_agency_deduplication_keeps_most_frequent_spelling_after_interruption(
    spark, refined_dir
):
    with fail_before_copy(FACT_TABLE):
        deduplicate_agencies(spark, refined_dir)
    with pytest.raises(star_store.StarNotReadyError):
        star_store.open_star(spark, refined_dir)

    star = deduplicate_agencies(spark, refined_dir)
    assert rows_of(star.dimensions[DIM_AGENCY]) == [
        (2, "SAUDE"),
        (5, "Obras"),
        (6, ""),
        (7, None),
    ]
    assert [row.sk_orgao for row in rows_of(star.fact)] == [
        None,
        2,
        2,
        2,
        5,
        5,
        6,
        7,
        9,
    ]
    assert (
        deduplicate_agencies(spark, refined_dir).fact.inputFiles()
        == star.fact.inputFiles()
    )


def test_agency_deduplication_preserves_other_columns(result_of, data_dir):
    def drop_agency_columns(rows):
        return sort_rows((row[0], *row[2:6]) for row in rows)

    merged = result_of(merging.star_agency_merge, data_dir)
    assert drop_agency_columns(merged) == drop_agency_columns(
        rows_of(run_reference_query(data_dir, "denormalize_star"))
    )


def test_archive_accumulates_loads_across_interrupted_runs(
    spark, refined_dir, tmp_path
):
    def archive_day(day):
        period = (utc(f"2024-02-0{bound}T00:00:00") for bound in (day, day + 1))
        return archive_loads(spark, refined_dir, str(tmp_path / "archive"), *period)

    with stopped_at(files, "write_state"):
        archive_day(2)
    assert star_store.open_star(spark, refined_dir).fact.count() == len(KEYS)
    with fail_before_copy(DIM_TIME.table):
        archive_day(1)
    for day in (1, 2, 2):
        star = archive_day(day)

    archive = open_archive(star, str(tmp_path / "archive"))
    assert rows_of(archive.fact.select("sk_tempo")) == [(1,)] * 3 + [(2,)] * 2
    assert rows_of(star.fact.select("sk_tempo")) == [(None,), (3,), (3,), (9,)]
    assert (
        rows_of(archive.dimensions[DIM_TIME]) + rows_of(star.dimensions[DIM_TIME])
        == DAYS
    )


def test_archived_batch_is_skipped_on_replay_and_its_key_is_not_reused(
    spark, refined_dir
):
    def append_batch(batch_id, load_date):
        raw_df = make_table_df(
            spark,
            "raw_cases",
            [make_raw_case(_ingested_at=f"{load_date}T00:00:00+00:00")],
        )
        star_store.append_to_star(
            with_parsed_timestamp(clean(raw_df)), refined_dir, batch_id
        )

    append_batch("faulty", "2026-01-01")
    archive_dir = str(Path(refined_dir, "_archive"))
    archive_loads(spark, refined_dir, archive_dir, utc("2026-01-01"), utc("2026-01-02"))
    append_batch("faulty", "2026-01-01")
    append_batch("next", "2026-02-01")
    time_keys = rows_of(
        star_store.open_star(spark, refined_dir).fact.select("sk_tempo")
    )
    assert time_keys[-2:] == [(9,), (11,)]
