"""Queries that validate and ingest CSV files from the landing zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, inline, lit, map_entries, struct, transform

from casemart.operators import upload_checks
from casemart.operators.notices import reconcile_arrivals
from casemart.operators.raw_rows import (
    header_value_map,
    with_source_columns,
    unknown_value_counts,
)
from casemart.plans.quarantine import load_valid_records
from casemart.plans.stages import (
    LakeLayout,
    run_raw_stage,
    run_trusted_stage,
    run_typed_load,
    run_workflow,
)
from casemart.queries import INGESTED_AT, TRANSFORMED_AT
from casemart.schema import RAW_COLUMNS, SOURCE_COLUMNS
from casemart.sources.csv_reader import RECORD_KEY, SPARK_TYPES
from casemart.sources.csv_uploads import CheckedUploads, check_uploads, is_accepted
from casemart.sources.dataset import table, read_upload_archive
from casemart.sources.landing import Landing, restore_landing
from casemart.workspace import new_scratch_path


def restored_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Restore the dataset's archived uploads as files in a new landing directory."""
    return restore_landing(
        read_upload_archive(spark, data_dir), new_scratch_path(spark, "landing")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source columns of all records in accepted uploads, with missing values as null."""
    records = _validated_uploads(spark, data_dir).where(is_accepted()).records()
    return with_source_columns(records).select(
        "upload_id", "record_no", *SOURCE_COLUMNS
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result and rejection reason, if any."""
    return upload_checks.file_validation_results(_validated_uploads(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads whose header differs from the expected one, with the differences."""
    return upload_checks.detect_header_drift(_validated_uploads(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted upload's column names, with data types inferred from all values."""
    return upload_checks.infer_schemas(_validated_uploads(spark, data_dir))


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted uploads with inferred column types and return one row per non-null value."""
    typed_df = run_typed_load(
        spark, restored_landing(spark, data_dir), new_scratch_path(spark, "typed")
    )

    def build_cell_array(data_type: str) -> Column:
        def to_cell_struct(entry: Column) -> Column:
            values = {
                type_name: lit(None).cast(spark_type)
                for type_name, spark_type in SPARK_TYPES.items()
            }
            values[data_type] = entry["value"]
            return struct(
                entry["key"].alias("column_name"),
                lit(data_type).alias("data_type"),
                *(
                    value.alias(f"{type_name}_value")
                    for type_name, value in values.items()
                ),
            )

        entries = map_entries(header_value_map(typed_df, SPARK_TYPES[data_type]))
        return transform(
            F.filter(entries, lambda entry: entry["value"].isNotNull()), to_cell_struct
        )

    return typed_df.select(
        *RECORD_KEY, inline(concat(*map(build_cell_array, SPARK_TYPES)))
    )


def csv_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records, even from malformed files, and return the quarantined records."""
    quarantined = load_valid_records(
        read_upload_archive(spark, data_dir),
        new_scratch_path(spark, "raw"),
        new_scratch_path(spark, "quarantine"),
        INGESTED_AT,
    )
    return quarantined.drop("object_key", "record")


def raw_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a landing directory into the raw layer and return its known columns."""
    landing = restored_landing(spark, data_dir)
    return run_raw_stage(
        spark, landing, new_scratch_path(spark, "raw"), INGESTED_AT
    ).select(*RAW_COLUMNS)


def open_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate extra source columns to the trusted layer and count their values by type."""
    lake = LakeLayout(new_scratch_path(spark, "lake"))
    run_raw_stage(spark, restored_landing(spark, data_dir), lake.raw, INGESTED_AT)
    return unknown_value_counts(
        run_trusted_stage(spark, lake.raw, lake.trusted, TRANSFORMED_AT)
    )


def csv_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow on landed files and return the fact table joined to its dimensions."""
    landing = restored_landing(spark, data_dir)
    return run_workflow(
        spark, landing, new_scratch_path(spark, "lake"), INGESTED_AT
    ).keyed_cases()


def arrival_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploads with arrival events to find unmatched records on either side."""
    events = table(spark, data_dir, "arrival_events")
    return reconcile_arrivals(read_upload_archive(spark, data_dir), events)


def _validated_uploads(spark: SparkSession, data_dir: str) -> CheckedUploads:
    return check_uploads(read_upload_archive(spark, data_dir))
