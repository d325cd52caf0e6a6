"""Data profiling, data quality report and audit queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemart.analytics import audits
from casemart.functions.instants import get_run_timestamp
from casemart.operators import profile, quality
from casemart.operators.cleaning import to_trusted, with_safety_labels
from casemart.plans.exports import export_load_reports
from casemart.queries import INGESTED_AT, TRANSFORMED_AT
from casemart.schema import PROMPT_LABEL, TYPE
from casemart.sources.dataset import SCHEMAS, read_published_star, raw_cases, table
from casemart.workspace import new_scratch_path


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the dataset."""
    return profile.row_counts({name: table(spark, data_dir, name) for name in SCHEMAS})


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw layer's columns in order, with their data types and the row count."""
    return profile.describe_columns(_raw_layer(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw layer."""
    return profile.null_counts(_raw_layer(spark, data_dir)).select(
        "column_name", "nulls"
    )


def type_distribution_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw case type value, including null."""
    return profile.value_counts(raw_cases(spark, data_dir), TYPE)


def safety_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by prompt safety label."""
    return profile.value_counts(_raw_layer(spark, data_dir), PROMPT_LABEL)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for each raw text column."""
    return profile.text_profile(raw_cases(spark, data_dir))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layer's JSON quality report and return its entries."""
    report = quality.build_raw_report(_raw_layer(spark, data_dir))
    return report.save(
        new_scratch_path(spark, "raw"), get_run_timestamp(INGESTED_AT)
    ).entries


def trusted_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trusted layer's JSON quality report and return its entries."""
    report = quality.build_trusted_report(
        to_trusted(raw_cases(spark, data_dir), TRANSFORMED_AT)
    )
    return report.save(
        new_scratch_path(spark, "trusted"), get_run_timestamp(TRANSFORMED_AT)
    ).entries


def json_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layer's JSON quality report and return the entries read back from the file."""
    report_dir = new_scratch_path(spark, "raw")
    quality.build_raw_report(_raw_layer(spark, data_dir)).save(
        report_dir, get_run_timestamp(INGESTED_AT)
    )
    return quality.read_report_entries(spark, report_dir)


def report_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw layer's quality report as a single row with a JSON column."""
    run_timestamp = lit(get_run_timestamp(INGESTED_AT))
    return quality.raw_report_documents(_raw_layer(spark, data_dir), [], run_timestamp)


def load_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one quality report per load and read back the report history."""
    return export_load_reports(
        raw_cases(spark, data_dir), new_scratch_path(spark, "history")
    )


def safety_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw safety value to its label, with counts for prompts and responses."""
    return audits.safety_label_map(raw_cases(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw variants and rows that map to each cleaned subject, agency and type."""
    return audits.cleaning_impact(raw_cases(spark, data_dir))


def type_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each load's case type distribution from all earlier loads combined."""
    return audits.type_mix_drift(raw_cases(spark, data_dir))


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows within each load and against earlier loads."""
    return audits.count_duplicates_per_load(raw_cases(spark, data_dir))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cases added, removed and changed by each reload of a file."""
    return audits.reload_diff(raw_cases(spark, data_dir))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the published star schema for null or orphaned keys and unused dimension members."""
    return audits.star_integrity(read_published_star(spark, data_dir))


def _raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_safety_labels(raw_cases(spark, data_dir))
