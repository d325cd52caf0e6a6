"""Raw-to-trusted cleaning queries: the individual rules and the stages that combine them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from casemart.functions import instants, text
from casemart.operators import cleaning
from casemart.plans.quarantine import quarantine_incomplete
from casemart.plans.stages import RAW_TABLE, run_trusted_stage
from casemart.queries import INGESTED_AT, TRANSFORMED_AT
from casemart.schema import (
    AGENCY,
    CASE_ID,
    CATEGORY_COLUMNS,
    INGESTED_AT_TS,
    ISSUES_TO_LABEL_COLUMN,
    PROMPT,
    SOURCE_FILE,
    INGESTED_AT_TEXT,
    TYPE,
)
from casemart.sources.dataset import raw_cases, read_upload_archive
from casemart.sources.tables import read_table, replace_table
from casemart.workspace import new_scratch_path


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each prompt."""
    return _select_case_columns(
        spark, data_dir, text.strip_whitespace(col(PROMPT)).alias(PROMPT)
    )


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each prompt to a single space."""
    return _select_case_columns(
        spark, data_dir, text.collapse_whitespace(col(PROMPT)).alias(PROMPT)
    )


def capitalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw case type and its sentence-case form, preserving whitespace."""
    return _select_case_columns(
        spark, data_dir, TYPE, text.sentence_case(col(TYPE)).alias("capitalized")
    )


def safety_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prompt's raw safety issue list and its derived label."""
    issues = col("prompt_safety_issues")
    return _select_case_columns(
        spark, data_dir, issues, text.safety_label(issues).alias("label")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ingestion timestamp string and its parsed value (null if invalid)."""
    return _select_case_columns(
        spark,
        data_dir,
        INGESTED_AT_TEXT,
        instants.parse_stamp(col(INGESTED_AT_TEXT)).alias(INGESTED_AT_TS),
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC year, month, day and weekday from each ingestion timestamp."""
    fields = instants.calendar_fields(col(INGESTED_AT_TS))
    return parse_timestamp(spark, data_dir).withColumns(fields).select(CASE_ID, *fields)


def file_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's object key and its basename."""
    file_name = text.file_basename(col("object_key")).alias("file_name")
    return read_upload_archive(spark, data_dir).select(
        "upload_id", "object_key", file_name
    )


def iso_utc_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each upload time as the ISO 8601 UTC string used in lineage columns."""
    timestamp_text = instants.format_stamp(col("uploaded_at")).alias("stamp")
    return read_upload_archive(spark, data_dir).select("upload_id", timestamp_text)


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion metadata that a single run adds to each upload's rows."""
    uploads = read_upload_archive(spark, data_dir).select("upload_id", "object_key")
    return cleaning.add_ingestion_metadata(uploads, col("object_key"), INGESTED_AT)


def stamp_transformation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's lineage columns with the transformation timestamp added."""
    lineage = _select_case_columns(spark, data_dir, INGESTED_AT_TEXT, SOURCE_FILE)
    return cleaning.add_transformation_timestamp(lineage, TRANSFORMED_AT)


def derive_safety_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's prompt and response safety issue lists, followed by their labels."""
    return cleaning.with_safety_labels(
        _select_case_columns(spark, data_dir, *ISSUES_TO_LABEL_COLUMN)
    )


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in the subject, agency and type columns."""
    return cleaning.tidy_categories(
        _select_case_columns(spark, data_dir, *CATEGORY_COLUMNS)
    )


def standardize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in the type column and convert it to sentence case."""
    return cleaning.sentence_case_type(clean_text_columns(spark, data_dir)).select(
        CASE_ID, TYPE
    )


def drop_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the safety issue list columns from the raw cases."""
    return cleaning.without_safety_lists(raw_cases(spark, data_dir))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer using the schema stored in its Parquet files."""
    return read_table(spark, data_dir, RAW_TABLE)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled rows as a raw layer snapshot and read it back."""
    labelled = cleaning.with_safety_labels(raw_cases(spark, data_dir))
    return replace_table(labelled, new_scratch_path(spark, "raw"), RAW_TABLE)


def trusted_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trusted layer from the dataset's raw layer and read it back."""
    return run_trusted_stage(
        spark, data_dir, new_scratch_path(spark, "trusted"), TRANSFORMED_AT
    )


def incomplete_case_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete cases to a trusted layer and return the quarantined cases with reasons."""
    quarantined = quarantine_incomplete(
        raw_cases(spark, data_dir),
        new_scratch_path(spark, "trusted"),
        new_scratch_path(spark, "quarantine"),
        TRANSFORMED_AT,
    )
    return quarantined.select(
        CASE_ID, SOURCE_FILE, INGESTED_AT_TEXT, TYPE, AGENCY, "reasons"
    )


def _select_case_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return raw_cases(spark, data_dir).select(CASE_ID, *columns)
