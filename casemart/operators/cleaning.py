"""Row-level transformations from loaded data to the raw layer, and from raw to trusted.

The layers have open schemas: rules skip missing columns and pass unknown columns through. No rule
drops rows or requires a shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from casemart.functions.instants import parse_stamp, get_run_timestamp
from casemart.functions.text import (
    file_basename,
    safety_label,
    sentence_case,
    tidy_whitespace,
)
from casemart.operators.reshape import with_pushdown_barrier
from casemart.schema import (
    CATEGORY_COLUMNS,
    INGESTED_AT_TS,
    ISSUES_TO_LABEL_COLUMN,
    SOURCE_FILE,
    INGESTED_AT_TEXT,
    TRANSFORMED_AT,
    TYPE,
    require_columns,
)


def lineage_columns(ingested_at: Column, path: Column) -> dict[str, Column]:
    """Return the ingestion timestamp and source file columns."""
    return {INGESTED_AT_TEXT: ingested_at, SOURCE_FILE: file_basename(path)}


def add_ingestion_metadata(
    rows: DataFrame, path: Column, run_time: datetime | None = None
) -> DataFrame:
    """Add the run timestamp and the source file name from `path`."""
    return rows.withColumns(lineage_columns(lit(get_run_timestamp(run_time)), path))


def add_transformation_timestamp(
    rows: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Add the timestamp of the run that cleaned the rows."""
    return rows.withColumn(TRANSFORMED_AT, lit(get_run_timestamp(run_time)))


def with_safety_labels(rows: DataFrame) -> DataFrame:
    """Derive a label column from each safety issue list, unless that column already exists."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            label_col: safety_label(col(issues_col))
            for issues_col, label_col in ISSUES_TO_LABEL_COLUMN.items()
            if issues_col in existing_columns and label_col not in existing_columns
        }
    )


def without_safety_lists(rows: DataFrame) -> DataFrame:
    """Drop the raw safety issue lists, which the label columns replace."""
    return rows.drop(*ISSUES_TO_LABEL_COLUMN)


def tidy_categories(rows: DataFrame) -> DataFrame:
    """Collapse and trim whitespace in the subject, agency and type columns."""
    existing_columns = [name for name in CATEGORY_COLUMNS if name in rows.columns]
    return rows.withColumns(
        {name: tidy_whitespace(col(name)) for name in existing_columns}
    )


def sentence_case_type(rows: DataFrame) -> DataFrame:
    """Convert the type column to sentence case. Agency and subject keep their original casing."""
    return (
        rows.withColumn(TYPE, sentence_case(col(TYPE)))
        if TYPE in rows.columns
        else rows
    )


def with_parsed_timestamp(rows: DataFrame) -> DataFrame:
    """Add the parsed ingestion timestamp, or null if parsing fails."""
    return (
        rows.withColumn(INGESTED_AT_TS, parse_stamp(col(INGESTED_AT_TEXT)))
        if INGESTED_AT_TEXT in rows.columns
        else rows
    )


def clean(rows: DataFrame) -> DataFrame:
    """Apply all cleaning rules, skipping missing columns."""
    return (
        rows.transform(with_safety_labels)
        .transform(without_safety_lists)
        .transform(tidy_categories)
        .transform(sentence_case_type)
    )


def to_trusted(raw_df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Clean and timestamp rows for the trusted layer. Raise if the type column is missing."""
    require_columns(raw_df, [TYPE], "the trusted layer")
    return add_transformation_timestamp(clean(raw_df), run_time)


def count_cleaned_variants(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Count the `cases` for each distinct raw variant of `columns`, then clean the variants.

    Aggregating first runs the rules once per variant instead of once per row. Variants that
    normalize to the same values remain separate rows.
    """
    variant_counts = raw_df.groupBy(*columns).agg(count("*").alias("cases"))
    return with_pushdown_barrier(with_parsed_timestamp(clean(variant_counts)))
