"""Tests for physical plan properties and session settings that matter on a cluster."""

import re
from types import SimpleNamespace
from unittest import mock

import pytest

from casemart import queries, workspace
from casemart.operators.cleaning import to_trusted
from casemart.operators.notices import parse_notifications
from casemart.operators.sizing import SMALL_TABLE_SETTING
from casemart.plans.stages import TRUSTED_TABLE
from casemart.queries import modelling
from casemart.schema import FREE_TEXT_COLUMNS
from casemart.sources.csv_uploads import check_uploads, is_accepted
from casemart.sources.dataset import raw_cases, table
from casemart.sources.landing import Landing
from casemart.sources.tables import read_table
from tests.support import HEADER, get_executed_plan, session_with_settings


def get_scanned_columns(spark, query_name: str, data_dir: str) -> list[set[str]]:
    session = session_with_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    plan = get_executed_plan(queries.by_name()[query_name](session, data_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_cleaning_runs_in_one_stage_without_python_udfs(spark, sample_dir):
    plan = get_executed_plan(to_trusted(raw_cases(spark, sample_dir)))
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_small_files_are_coalesced_and_validated_once_without_shuffle(spark, tmp_path):
    for n in range(400):
        (tmp_path / f"{n}.csv").write_text(HEADER)
    uploads = Landing(spark, str(tmp_path)).uploads()
    records = check_uploads(uploads).where(is_accepted()).records()
    plan = get_executed_plan(records)
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("bad_encoding") == 1
    )
    assert records.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    cached_plan = get_executed_plan(
        check_uploads(uploads, remember=True).where(is_accepted()).records()
    )
    assert "Exchange" not in cached_plan and "bad_encoding" not in cached_plan


def test_each_payload_and_each_record_is_parsed_once(spark, sample_dir):
    assert (
        get_executed_plan(
            parse_notifications(table(spark, sample_dir, "arrival_events"))
        ).count("from_json")
        == 2
    )


def test_fact_build_prunes_free_text_columns(spark, sample_dir):
    (columns,) = get_scanned_columns(spark, "fact_cases", sample_dir)
    assert columns.isdisjoint(FREE_TEXT_COLUMNS)


def test_report_scans_only_required_keys_and_dimensions(spark, sample_dir):
    scans = get_scanned_columns(spark, "top_agencies", sample_dir)
    assert scans == [{"sk_orgao"}, {"sk_orgao", "nome_orgao"}]


@pytest.mark.parametrize(
    "name", ["fact_cases", "key_lookup", "composite_key_lookup", "time_key_lookup"]
)
def test_small_dimensions_are_broadcast_and_large_input_is_scanned_once(
    spark, sample_dir, name
):
    settings = {SMALL_TABLE_SETTING: 30_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    result = queries.by_name()[name](session_with_settings(spark, settings), sample_dir)
    plan = get_executed_plan(result)
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}
    assert (
        plan.count("FileScan") <= 1 + plan.count("Join")
        and "hashpartitioning" not in plan
    )


def test_sql_reads_published_files_in_place(spark, sample_dir):
    with mock.patch.object(modelling.catalog, "run_sql") as run_sql:
        modelling.sql_over_star(spark, sample_dir)
    fact = spark.table(f"{run_sql.call_args.args[1]}.fato_manifestacoes")
    assert fact.inputFiles() == table(spark, sample_dir, "pub_fato").inputFiles()


def test_workspace_uses_session_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
