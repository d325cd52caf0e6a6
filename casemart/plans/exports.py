"""Exports derived from the layers for downstream consumers: SQL users, auditors and analysts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casemart.operators.cleaning import clean, with_parsed_timestamp, with_safety_labels
from casemart.operators.history import build_scd2_versions
from casemart.operators.quality import raw_report_documents
from casemart.operators.star import StarSchema
from casemart.schema import (
    AGENCY,
    CALENDAR_COLUMNS,
    CASE_ID,
    INGESTED_AT_TS,
    LOAD_KEY,
    MEASURE,
    PROMPT_LABEL,
    RESPONSE_LABEL,
    INGESTED_AT_TEXT,
    SUBJECT,
    TYPE,
)
from casemart.sources.tables import replace_table

WIDE_TABLE = "wide_cases.parquet"
LOAD_REPORTS_TABLE = "load_reports.parquet"
CASE_HISTORY_TABLE = "case_history.parquet"


def export_wide_table(star: StarSchema, export_dir: str) -> DataFrame:
    """Overwrite the denormalized export of all cases, partitioned by year and month."""
    dim_columns = (
        *CALENDAR_COLUMNS,
        INGESTED_AT_TS,
        TYPE,
        AGENCY,
        PROMPT_LABEL,
        RESPONSE_LABEL,
    )
    wide_df = star.wide(*dim_columns).select(*dim_columns, SUBJECT, MEASURE)
    return replace_table(wide_df, export_dir, WIDE_TABLE, ["ano", "mes"]).select(
        wide_df.columns
    )


def export_load_reports(raw_df: DataFrame, history_dir: str) -> DataFrame:
    """Overwrite the quality history with one JSON report per load, dated by its ingestion time."""
    reports_df = raw_report_documents(
        with_safety_labels(raw_df), LOAD_KEY, col(INGESTED_AT_TEXT)
    )
    return replace_table(reports_df, history_dir, LOAD_REPORTS_TABLE)


def export_case_history(raw_df: DataFrame, history_dir: str) -> DataFrame:
    """Overwrite the SCD Type 2 history of each case's type and agency.

    Rows without a valid ingestion timestamp are dropped.
    """
    snapshots_df = with_parsed_timestamp(
        clean(raw_df.select(CASE_ID, TYPE, AGENCY, INGESTED_AT_TEXT))
    ).dropna(subset=INGESTED_AT_TS)
    history_df = build_scd2_versions(
        snapshots_df, CASE_ID, INGESTED_AT_TS, [TYPE, AGENCY]
    )
    return replace_table(history_df, history_dir, CASE_HISTORY_TABLE)
