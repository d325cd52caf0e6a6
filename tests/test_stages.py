"""Integration tests for the pipeline stages: a hand-calculated star schema and failure handling."""

import csv
import json
from pathlib import Path

import pytest

from casemart import cli
from casemart.analytics import dashboard
from casemart.operators.cleaning import clean, with_parsed_timestamp
from casemart.plans import stages, star_store
from casemart.plans.stages import LakeLayout
from casemart.schema import AGENCY, TYPE, MissingColumnsError
from casemart.sources import catalog
from casemart.sources.csv_uploads import RejectedUploadError
from casemart.sources.tables import append_batch_idempotent, read_table, replace_table
from tests.support import (
    INGESTION_TIMESTAMP,
    make_raw_case,
    make_df,
    rows_of,
    sort_rows,
    make_table_df,
    utc,
)

INGESTED_AT = utc(INGESTION_TIMESTAMP[:-6])

# A header row followed by six synthetic cases.
CASES = [
    [
        "assunto",
        AGENCY,
        TYPE,
        "prompt_safety_issues",
        "response_safety_issues",
        "canal.1",
    ],
    [" Benefício  atrasado ", "Órgão B", "RECLAMAÇÃO", "[]", "[]", "web"],
    ["Vacina", " Órgão\tB ", " reclamação", '["pii"]', None, "N/A"],
    ["Fraude", "Agência A", "denúncia", "['hate', 'pii']", '["pii"]', " carta "],
    ["Atendimento", "agência A", "Elogio", None, "[ ]"],
    [None, None, "Elogio", "[]", "[]"],
    ["Outro", "Órgão B", None, "[]", "[]"],
]


def write_landing_file(landing_dir: Path, filename: str, records: list[list]) -> str:
    landing_dir.mkdir(exist_ok=True)
    with open(landing_dir / filename, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(records)
    return str(landing_dir)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> LakeLayout:
    root = tmp_path_factory.mktemp("the lake")
    landing = write_landing_file(root / "landing", "casos.csv", CASES)
    write_landing_file(
        root / "landing", "too_long.csv", [[TYPE], ["Elogio", "surplus"]]
    )
    write_landing_file(root / "landing", "type_only.csv", [[TYPE], ["Elogio"]])
    path_args = ["--input_path", landing, "--output_path", str(root)]
    cli.main(["workflow", *path_args, "--at", INGESTION_TIMESTAMP], spark)
    return LakeLayout(str(root))


def test_workflow_builds_star_schema(spark, lake):
    tables = star_store.open_star(spark, lake.refined).tables()
    assert {name: rows_of(df) for name, df in tables.items()} == {
        "dim_tipo": [(1, None), (2, "Denúncia"), (3, "Elogio"), (4, "Reclamação")],
        "dim_orgao": [(1, None), (2, "Agência A"), (3, "agência A"), (4, "Órgão B")],
        "dim_safety": [
            (1, "hate, pii", "pii"),
            (2, "none", "none"),
            (3, "pii", "none"),
        ],
        "dim_tempo": [(1, INGESTED_AT, 2026, 5, 7, 5)],
        "fato_manifestacoes": [
            (None, 4, 2, 1, "Outro", 1),
            (2, 2, 1, 1, "Fraude", 1),
            (3, None, 2, 1, None, 1),
            (3, 3, 2, 1, "Atendimento", 1),
            (4, 4, 2, 1, "Benefício atrasado", 1),
            (4, 4, 3, 1, "Vacina", 1),
        ],
    }


def test_dashboard_reads_star_schema(spark, lake):
    star = star_store.open_star(spark, lake.refined)
    counts = star.counts(TYPE, AGENCY)
    assert rows_of(dashboard.headline_kpis(counts)) == [(6, 3, 3)]
    assert rows_of(dashboard.share_by_type(counts)) == [
        (1, "Elogio", 2, 40.0),
        (2, "Reclamação", 2, 40.0),
        (3, "Denúncia", 1, 20.0),
    ]
    assert rows_of(dashboard.top_agencies(counts, k=2)) == [
        (1, "Órgão B", 3),
        (2, "Agência A", 1),
    ]
    assert rows_of(dashboard.top_agencies(counts, "Elogio")) == [(1, "agência A", 1)]
    assert dashboard.detail_rows(star).count() == 6


def test_dashboard_command_prints_filtered_results(spark, lake, capsys):
    cli.main(
        ["dashboard", "--input_path", lake.refined, "--case_type", "Denúncia"], spark
    )
    stdout = capsys.readouterr().out
    assert "type_options" in stdout and "Fraude" in stdout and "Vacina" not in stdout


def test_upload_log_records_validation_result_per_file(spark, lake):
    log = read_table(spark, lake.raw, stages.UPLOAD_LOG).select(
        "object_key", "verdict", "loaded"
    )
    assert rows_of(log) == [
        ("casos.csv", "accepted", True),
        ("too_long.csv", "long_record", False),
        ("type_only.csv", "accepted", False),
    ]


def test_each_stage_writes_run_summary(lake):
    raw, trusted, refined = (
        json.loads(Path(layer_dir, stages.RUN_SUMMARY).read_text(encoding="utf-8"))
        for layer_dir in (lake.raw, lake.trusted, lake.refined)
    )
    assert raw == {
        "rows": 6,
        "files": {"loaded": 1, "not_star_ready": 1, "long_record": 1},
    }
    assert trusted == {
        "rows": 6,
        "commonest_types": {"Elogio": 2, "Reclamação": 2, "Denúncia": 1},
    }
    assert list(refined["rows"].values()) == [4, 4, 3, 1, 6]
    assert list(refined["first_types"].values()) == [
        None,
        "Denúncia",
        "Elogio",
        "Reclamação",
    ]


def test_unknown_column_passes_through_to_trusted_layer(spark, lake):
    trusted_df = read_table(spark, lake.trusted, stages.TRUSTED_TABLE)
    non_null_df = trusted_df.select("assunto", "`canal.1`").where(
        "`canal.1` IS NOT NULL"
    )
    assert rows_of(non_null_df) == [
        ("Benefício atrasado", "web"),
        ("Fraude", " carta "),
    ]


def test_raw_quality_report_is_single_indented_json_document(spark, lake):
    text = Path(lake.raw, "quality_report.json").read_text(encoding="utf-8")
    report = json.loads(text)
    columns = read_table(spark, lake.raw, stages.RAW_TABLE).columns
    assert text == json.dumps(report, indent=2, ensure_ascii=False) + "\n"
    assert list(report.items())[:4] == [
        ("timestamp", INGESTION_TIMESTAMP),
        ("total_rows", 6),
        ("total_columns", 15),
        ("columns", columns),
    ]
    assert list(report)[4:] == [
        "null_counts",
        "tipo_manifestacao_dist",
        "safety_prompt_dist",
    ]
    assert (
        list(report["null_counts"]) == columns and report["null_counts"]["canal.1"] == 4
    )
    case_types = ["Elogio", " reclamação", "RECLAMAÇÃO", "denúncia", "nan"]
    assert list(report["tipo_manifestacao_dist"].items()) == list(
        zip(case_types, [2, 1, 1, 1, 1])
    )


def test_trusted_command_writes_quality_report(spark, lake, tmp_path):
    cli.main(
        ["trusted", "--input_path", lake.raw, "--output_path", str(tmp_path)], spark
    )
    report = json.loads((tmp_path / "quality_report.json").read_text(encoding="utf-8"))
    assert list(report)[:4] == ["timestamp", "total_rows", "columns", "null_counts"]
    assert list(report["tipo_manifestacao_dist"]) == [
        "Elogio",
        "Reclamação",
        "Denúncia",
    ]
    assert list(report["nome_orgao_top10"]) == ["Órgão B", "Agência A", "agência A"]


def test_sql_command_saves_query_result(spark, lake, tmp_path):
    statement = f"SELECT assunto FROM fato_manifestacoes NATURAL JOIN dim_tipo WHERE {TYPE} = :t"
    path_args = ["--input_path", lake.refined, "--output_path", str(tmp_path)]
    cli.main(
        ["sql", *path_args, "--statement", statement, "--parameters", "t=Denúncia"],
        spark,
    )
    (result_path,) = tmp_path.iterdir()
    assert rows_of(read_table(spark, str(tmp_path), result_path.name)) == [("Fraude",)]
    assert spark.catalog.currentDatabase() == "default"


def test_rerun_overwrites_raw_layer_unless_strict_validation_fails(spark, tmp_path):
    landing = tmp_path / "landing"
    raw_dir = tmp_path / "raw"
    stages.run_raw_stage(
        spark, write_landing_file(landing, "a.csv", CASES), str(raw_dir)
    )
    (raw_dir / "notes.txt").write_text("not the stage's own")

    write_landing_file(landing, "no_type.csv", [["assunto"], ["Luz"]])
    with pytest.raises(RejectedUploadError, match="no_type"):
        stages.run_raw_stage(spark, str(landing), str(raw_dir), strict=True)
    assert read_table(spark, str(raw_dir), stages.RAW_TABLE).count() == 6

    write_landing_file(landing, "header.csv", CASES[:1])
    assert (
        stages.run_raw_stage(spark, str(landing / "header.csv"), str(raw_dir)).count()
        == 0
    )
    report = json.loads((raw_dir / "quality_report.json").read_text())
    assert (report["total_rows"], report["tipo_manifestacao_dist"]) == (0, {})
    assert (raw_dir / "notes.txt").exists()


def test_sql_command_supports_typed_parameters_and_duplicate_column_names(
    spark, lake, tmp_path
):
    statement = """SELECT *, typeof(:day) AS kind FROM fato_manifestacoes f
                   JOIN dim_tipo t ON f.sk_tipo = t.sk_tipo LIMIT :n"""
    path_args = ["--input_path", lake.refined, "--output_path", str(tmp_path)]
    parameters = ["--parameters", "n:int=2", "day:date=2026-05-07"]
    cli.main(["sql", *path_args, "--statement", statement, *parameters], spark)
    rows = rows_of(read_table(spark, str(tmp_path), next(tmp_path.iterdir()).name))
    assert [(row.sk_tipo == row.sk_tipo_2, row.kind) for row in rows] == [
        (True, "date")
    ] * 2


def test_workflow_writes_trusted_report_with_run_timestamp(lake):
    report = json.loads(
        Path(lake.trusted, "quality_report.json").read_text(encoding="utf-8")
    )
    assert (report["timestamp"], report["total_rows"]) == (INGESTION_TIMESTAMP, 6)


def test_rejected_single_file_leaves_all_layers_unchanged(spark, lake):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(lake.root).rglob("*")}

    mtimes_before = get_mtimes()
    with pytest.raises(RejectedUploadError, match="long_record"):
        stages.run_workflow(spark, f"{lake.root}/landing/too_long.csv", lake.root)
    assert get_mtimes() == mtimes_before


def test_raw_stage_loads_hidden_and_wide_files_and_logs_empty_files(spark, tmp_path):
    landing = tmp_path / "landing"
    raw_dir = str(tmp_path / "raw")
    for name in ("a.csv", "_b.csv", ".d.csv"):
        write_landing_file(landing, name, [[TYPE], [name]])
    write_landing_file(landing / "_unit", "c.csv", [[TYPE], ["c.csv"]])
    write_landing_file(landing, "e.csv", [])
    extra_cols = [f"x{n}" for n in range(2001)]
    write_landing_file(
        landing, "wide.csv", [[TYPE, *extra_cols], ["wide.csv", *extra_cols]]
    )

    raw_df = stages.run_raw_stage(spark, str(landing), raw_dir)
    assert rows_of(raw_df.select(TYPE, "x2000")) == [
        *((name, None) for name in (".d.csv", "_b.csv", "a.csv", "c.csv")),
        ("wide.csv", "x2000"),
    ]
    log = read_table(spark, raw_dir, stages.UPLOAD_LOG)
    assert rows_of(log.where("NOT loaded").select("object_key", "verdict")) == [
        ("e.csv", "empty")
    ]


def test_typed_load_preserves_all_null_columns(spark, tmp_path):
    records = [[TYPE, "n", "blank", "record_no"], ["Elogio", "+007", "", "1e1"]]
    write_landing_file(tmp_path / "in", "a.csv", records)
    write_landing_file(tmp_path / "in", "b.csv", [["unused", TYPE]])
    typed_df = stages.run_typed_load(spark, str(tmp_path / "in"), str(tmp_path)).drop(
        "upload_id"
    )
    assert typed_df.columns == [
        "record_no",
        TYPE,
        "blank",
        "n",
        "record_no_2",
        "unused",
    ]
    assert repr(tuple(typed_df.first())) == repr((1, "Elogio", None, 7, 10.0, None))


def test_stages_validate_required_columns_before_writing(spark, tmp_path):
    lake = LakeLayout(str(tmp_path))
    replace_table(
        make_df(spark, [("Luz",)], "assunto string"), lake.raw, stages.RAW_TABLE
    )
    with pytest.raises(MissingColumnsError, match=TYPE):
        stages.run_trusted_stage(spark, lake.raw, lake.trusted)
    assert not Path(lake.trusted).exists()

    replace_table(
        make_df(spark, [(" ELOGIO",)], f"{TYPE} string"), lake.raw, stages.RAW_TABLE
    )
    trusted_df = stages.run_trusted_stage(spark, lake.raw, lake.trusted, INGESTED_AT)
    assert rows_of(trusted_df) == [("Elogio", INGESTION_TIMESTAMP)]
    with pytest.raises(MissingColumnsError, match=AGENCY):
        stages.run_refined_stage(spark, lake.trusted, lake.refined)
    assert not Path(lake.refined).exists()


def test_stage_failure_aborts_workflow(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no landing"):
        stages.run_workflow(spark, str(tmp_path / "no landing"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_partially_rebuilt_star_schema_cannot_be_opened(spark, tmp_path):
    def make_cases(*case_types):
        raw_df = make_table_df(
            spark,
            "raw_cases",
            [make_raw_case(tipo_manifestacao=name) for name in case_types],
        )
        return with_parsed_timestamp(clean(raw_df))

    refined_dir = str(tmp_path)
    star_store.rebuild_star(make_cases("Elogio"), refined_dir)
    star_store.rebuild_dimensions(make_cases("Denúncia", "Elogio"), refined_dir)
    star_store.ensure_star(spark, refined_dir)
    with pytest.raises(star_store.StarNotReadyError):
        star_store.open_star(spark, refined_dir)
    assert read_table(spark, refined_dir, "fato_manifestacoes").isEmpty()

    star_store.rebuild_star(make_cases("Denúncia", "Elogio"), refined_dir)
    star = star_store.open_star(spark, refined_dir)
    assert rows_of(star.counts(TYPE)) == [("Denúncia", 1), ("Elogio", 1)]


def test_register_folders_refreshes_overwritten_tables(spark, tmp_path):
    root = str(tmp_path / "refined é")

    def check_round_trip(rows, schema, partition_by=()):
        replace_table(
            make_df(spark, rows, schema), root, "my-cases.parquet", partition_by
        )
        assert catalog.register_folders(spark, root, "rewritten") == ["my_cases"]
        return rows_of(spark.table("rewritten.my_cases")) == sort_rows(rows)

    assert check_round_trip([(1,)], "n int")
    assert check_round_trip([(2,), (3,)], "n int")
    assert check_round_trip([("a", 2025), ("b", None)], "name string, ano int", ["ano"])
    assert check_round_trip([("c", 2026)], "name string, ano int", ["ano"])
    assert check_round_trip([("d", 2027)], "name string, ano int")


def test_register_folders_includes_appended_batches_and_rejects_name_collisions(
    spark, tmp_path
):
    replace_table(spark.range(1), str(tmp_path), "a-b")
    append_batch_idempotent(spark.range(1, 3), str(tmp_path), "a-b", 0)
    catalog.register_folders(spark, str(tmp_path), "appended")
    assert rows_of(spark.table("appended.a_b")) == [(0,), (1,), (2,)]
    replace_table(spark.range(1), str(tmp_path), "a_b")
    with pytest.raises(ValueError, match="would both be the table a_b"):
        catalog.register_folders(spark, str(tmp_path), "appended")


def test_register_folders_does_not_replace_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE owned")
    spark.range(3).write.saveAsTable("owned.cases")
    replace_table(spark.range(1), str(tmp_path), "cases")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_folders(spark, str(tmp_path), "owned")
    assert spark.table("owned.cases").count() == 3
