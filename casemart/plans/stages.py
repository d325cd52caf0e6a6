"""The raw, trusted and refined stages, and the workflow that runs them in sequence.

Each layer is a directory. A stage validates its inputs before writing, overwrites the tables it
owns in its output directory, and saves a run summary with row counts alongside them.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from casemart.functions.instants import get_run_timestamp
from casemart.operators.cleaning import to_trusted, with_parsed_timestamp
from casemart.operators.profile import value_counts, row_counts
from casemart.operators.quality import build_raw_report, build_trusted_report
from casemart.operators.raw_rows import (
    to_raw_rows,
    unknown_columns,
    unknown_column_names,
)
from casemart.operators.star import DIM_TYPE, StarSchema, preview_dimension
from casemart.plans.star_store import STAR_INPUT_COLUMNS, rebuild_star
from casemart.schema import TYPE, require_columns
from casemart.session import run_concurrently
from casemart.sources import files
from casemart.sources.csv_reader import uploads_to_dataframe
from casemart.sources.csv_uploads import (
    UPLOAD_COLUMNS,
    CheckedUploads,
    check_uploads,
    is_accepted,
    is_star_ready,
    require_all,
)
from casemart.sources.landing import Landing, resolve_landing
from casemart.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

RAW_TABLE = "raw_cases.parquet"
UPLOAD_LOG = "upload_log.parquet"
TYPED_TABLE = "typed_cases.parquet"
TYPED_UPLOAD_LOG = "typed_upload_log.parquet"
TRUSTED_TABLE = "trusted_cases.parquet"
TYPE_DISTRIBUTION = "type_distribution.parquet"
RUN_SUMMARY = "run_summary.json"


@dataclass(frozen=True)
class LakeLayout:
    """Paths of the data lake layers under a common root."""

    root: str

    @property
    def raw(self) -> str:
        return files.child(self.root, "raw")

    @property
    def trusted(self) -> str:
        return files.child(self.root, "trusted")

    @property
    def refined(self) -> str:
        return files.child(self.root, "refined")


def run_raw_stage(
    spark: SparkSession,
    landing: Landing | str,
    raw_dir: str,
    run_at: datetime | None = None,
    *,
    star_ready_only: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Ingest a CSV file or a landing directory into the raw layer and return the raw table.

    Adds lineage columns and safety labels, and passes unknown columns through. Also writes a quality
    report and a log of each file's verdict. A file that is malformed or has no type column is
    skipped, unless `landing` points directly to it or `strict` is set, in which case the run fails
    without writing anything.
    """
    landing = resolve_landing(spark, landing)
    checked = check_uploads(landing.uploads(), remember=True)
    load_condition = is_star_ready() if star_ready_only else is_accepted()
    if strict or files.is_file(spark, landing.path):
        require_all(checked.uploads, load_condition)
    return write_raw_layer(checked, load_condition, raw_dir, get_run_timestamp(run_at))


def write_raw_layer(
    checked: CheckedUploads, load_condition: Column, raw_dir: str, ingested_at: str
) -> DataFrame:
    """Overwrite the raw layer with records from the checked uploads matching `load_condition`."""
    upload_log_df = checked.uploads.select(
        *UPLOAD_COLUMNS, "verdict", load_condition.alias("loaded"), "header"
    )
    extra_columns = unknown_columns(unknown_column_names(upload_log_df.where("loaded")))
    records_df = to_raw_rows(
        checked.where(load_condition).records(), lit(ingested_at), *extra_columns
    )
    raw_df = replace_table(records_df, raw_dir, RAW_TABLE)
    load_status = when(col("loaded"), "loaded").when(is_accepted(), "not_star_ready")
    status_counts_df = upload_log_df.groupBy(
        load_status.otherwise(col("verdict"))
    ).count()
    _finalize_stage(
        raw_df.sparkSession,
        raw_dir,
        lambda: build_raw_report(raw_df).save(raw_dir, ingested_at),
        lambda: replace_table(upload_log_df.hint("rebalance"), raw_dir, UPLOAD_LOG),
        rows=raw_df.count,
        files=lambda: dict(status_counts_df.collect()),
    )
    return raw_df


def run_typed_load(
    spark: SparkSession, landing: Landing | str, output_dir: str
) -> DataFrame:
    """Overwrite the typed table with the accepted CSV files, inferring each column's type.

    If `landing` is a single file and it is rejected, the run fails without writing anything.
    """
    landing = resolve_landing(spark, landing)
    checked = check_uploads(landing.uploads(), remember=True)
    if files.is_file(spark, landing.path):
        require_all(checked.uploads, is_accepted())
    typed_df = uploads_to_dataframe(checked.where(is_accepted()), infer_types=True)
    replace_table(
        checked.uploads.select(*UPLOAD_COLUMNS, "verdict"), output_dir, TYPED_UPLOAD_LOG
    )
    return replace_table(typed_df, output_dir, TYPED_TABLE)


def run_trusted_stage(
    spark: SparkSession, raw_dir: str, trusted_dir: str, run_at: datetime | None = None
) -> DataFrame:
    """Clean the raw layer into the trusted layer, keeping every row, and return the trusted table.

    Also writes a quality report and the distribution of cleaned types. The most frequent types are
    included in the run summary.
    """
    run_at = run_at or datetime.now(timezone.utc)
    cleaned_df = to_trusted(read_table(spark, raw_dir, RAW_TABLE), run_at)
    trusted_df = replace_table(cleaned_df, trusted_dir, TRUSTED_TABLE)

    def write_type_distribution() -> dict[str, int]:
        type_counts_df = replace_table(
            value_counts(trusted_df, TYPE), trusted_dir, TYPE_DISTRIBUTION
        )
        return dict(type_counts_df.dropna().orderBy(desc("cases"), TYPE).take(20))

    _finalize_stage(
        spark,
        trusted_dir,
        lambda: build_trusted_report(trusted_df).save(
            trusted_dir, get_run_timestamp(run_at)
        ),
        rows=trusted_df.count,
        commonest_types=write_type_distribution,
    )
    return trusted_df


def run_refined_stage(
    spark: SparkSession, trusted_dir: str, refined_dir: str
) -> StarSchema:
    """Rebuild the star schema from the trusted layer and return it as written."""
    star = rebuild_star(read_star_input(spark, trusted_dir), refined_dir)
    _finalize_stage(
        spark,
        refined_dir,
        rows=lambda: dict(row_counts(star.tables()).collect()),
        first_types=lambda: dict(
            preview_dimension(star.dimensions[DIM_TYPE], DIM_TYPE).collect()
        ),
    )
    return star


def read_star_input(spark: SparkSession, trusted_dir: str) -> DataFrame:
    """Read the star schema's input columns from the trusted layer and parse the timestamp."""
    trusted_df = read_table(spark, trusted_dir, TRUSTED_TABLE)
    require_columns(trusted_df, STAR_INPUT_COLUMNS, "the star")
    return with_parsed_timestamp(trusted_df.select(*STAR_INPUT_COLUMNS))


def run_workflow(
    spark: SparkSession,
    landing: Landing | str,
    root: str,
    run_at: datetime | None = None,
    *,
    strict: bool = False,
) -> StarSchema:
    """Run all three stages on the landed CSV files, stopping at the first failure."""
    lake = LakeLayout(root)
    run_raw_stage(spark, landing, lake.raw, run_at, star_ready_only=True, strict=strict)
    run_trusted_stage(spark, lake.raw, lake.trusted, run_at)
    return run_refined_stage(spark, lake.trusted, lake.refined)


def _finalize_stage(
    spark: SparkSession, output_dir: str, *write_jobs: Callable, **metric_jobs: Callable
) -> None:
    """Write side outputs and compute metrics concurrently, then log and save the run summary."""
    results = run_concurrently(
        spark, lambda job: job(), [*write_jobs, *metric_jobs.values()]
    )
    summary = {name: results[job] for name, job in metric_jobs.items()}
    log.info("wrote %s: %s", output_dir, summary)
    summary_json = json.dumps(summary, indent=2, ensure_ascii=False)
    files.write_text(spark, files.child(output_dir, RUN_SUMMARY), [summary_json])
