"""Smoke test that every CLI job runs and writes its table. Table contents are tested elsewhere."""

from casemart import cli
from casemart.session import run_concurrently
from tests import odd_data

CLI_CASES = {
    "raw": ("raw {landing} {out} --strict", "raw_cases.parquet"),
    "salvage": (
        "salvage {landing} {work} --quarantine_path {out}",
        "bad_records.parquet",
    ),
    "complete": (
        "trusted-complete {data} {work} --quarantine_path {out}",
        "incomplete_cases.parquet",
    ),
    "merge-cases": ("merge-cases {data} {out}", "current_cases"),
    "merge-files": ("merge-files {data} {out}", "latest_loads"),
    "watch": ("watch {landing} {out}", "raw_cases.parquet"),
    "mirror": ("mirror {landing} {out}", "current_files"),
    "requested": ("load-requested {data} {out}", "request_outcomes.parquet"),
    "typed": ("typed {landing} {out}", "typed_cases.parquet"),
    "grow": (
        "watch-trusted {landing} {work}; append-star {work} {work} --batch_id 1;"
        "export {work} {out}",
        "wide_cases.parquet",
    ),
    "rebuild": (
        "trusted {data} {work}; refined {work} {out}; unite-agencies {out}",
        "dim_orgao",
    ),
    "withdraw": (
        "trusted {data} {work}; refined {work} {work};"
        "withdraw {work} {out} --start 2000-01-01T00:00+00:00 --end 2100-01-01T00:00+00:00",
        "fato_manifestacoes",
    ),
    "types": (
        "train-types {data} {work}; suggest {data} {out} --model_path {work} --router_path {work}",
        "predictions.parquet",
    ),
    "route": (
        "train-router {data} {work}; score {data} {out} --model_path {work}",
        "predictions.parquet",
    ),
    "query": ("query {data} {out} --name headline_kpis", "headline_kpis.parquet"),
}


def test_each_job_writes_its_table(spark, odd_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_bytes(odd_data.CSV_FILES[4])

    def run_and_check_output(name: str) -> bool:
        commands, table = CLI_CASES[name]
        work_dir = tmp_path / name / "work"
        out_dir = tmp_path / name / "out"
        paths = {
            "landing": tmp_path / "landing",
            "data": odd_dir,
            "work": work_dir,
            "out": out_dir,
        }
        for command in commands.split(";"):
            job, input_path, *rest = (arg.format(**paths) for arg in command.split())
            cli.main(
                [job, "--input_path", input_path, *(rest and ["--output_path", *rest])],
                spark,
            )
        return any((out_dir / table).rglob("*.parquet"))

    assert run_concurrently(spark, run_and_check_output, CLI_CASES) == dict.fromkeys(
        CLI_CASES, True
    )
