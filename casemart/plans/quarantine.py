"""Loads that quarantine bad records with a reason, instead of accepting or rejecting all input."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, isnull, lit, size, when

from casemart.functions.instants import parse_stamp, get_run_timestamp
from casemart.functions.text import is_blank
from casemart.operators.cleaning import to_trusted
from casemart.operators.lookup import lookup_join
from casemart.operators.raw_rows import (
    to_raw_rows,
    unknown_columns,
    unknown_column_names,
)
from casemart.operators.upload_checks import record_rejection_reason
from casemart.plans.stages import RAW_TABLE, TRUSTED_TABLE
from casemart.schema import AGENCY, INGESTED_AT_TEXT, TYPE, require_columns
from casemart.sources.csv_uploads import (
    ACCEPTED,
    LONG_RECORD,
    OPEN_QUOTE,
    check_uploads,
)
from casemart.sources.tables import replace_table
from casemart.workspace import materialize_to_parquet

BAD_RECORDS_TABLE = "bad_records.parquet"
INCOMPLETE_CASES_TABLE = "incomplete_cases.parquet"


def load_valid_records(
    uploads_df: DataFrame,
    raw_dir: str,
    quarantine_dir: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load all valid records, even from malformed files; quarantine and return the rest.

    A quarantined record keeps its original text and the number of records loaded from its file.
    An unclosed quote in a large file is truncated to the first few megabytes; the remainder is
    available only in the source file.
    """
    has_usable_header = col("verdict").isin(ACCEPTED, OPEN_QUOTE, LONG_RECORD)
    readable = check_uploads(uploads_df, remember=True).where(has_usable_header)
    extra_columns = unknown_columns(unknown_column_names(readable.uploads))
    valid_df = readable.records().where(
        (col("verdict") == ACCEPTED) | record_rejection_reason().isNull()
    )
    replace_table(
        to_raw_rows(valid_df, lit(get_run_timestamp(run_at)), *extra_columns),
        raw_dir,
        RAW_TABLE,
    )

    bad_file_records_df = readable.where(col("verdict") != ACCEPTED).records()
    reason = col("reason")
    validation_df = materialize_to_parquet(
        bad_file_records_df.withColumn("reason", record_rejection_reason()).select(
            "upload_id",
            "object_key",
            "record_no",
            reason,
            size("fields").alias("field_count"),
            size("header").alias("header_fields"),
            when(reason.isNotNull(), col("record")).alias("record"),
        )
    )
    loaded_counts_df = validation_df.groupBy("upload_id").agg(
        count_if(reason.isNull()).alias("loaded_records")
    )
    quarantined_df = lookup_join(
        validation_df.where(reason.isNotNull()), loaded_counts_df, ["upload_id"]
    )
    return replace_table(quarantined_df, quarantine_dir, BAD_RECORDS_TABLE)


def quarantine_incomplete(
    raw_df: DataFrame,
    trusted_dir: str,
    quarantine_dir: str,
    run_at: datetime | None = None,
) -> DataFrame:
    """Write the trusted layer, quarantining cases without a valid type, agency or timestamp.

    Returns the quarantined rows with all their columns and a comma-separated `reasons` column.
    """
    require_columns(raw_df, [TYPE, AGENCY, INGESTED_AT_TEXT], "the completeness check")
    reasons = _quarantine_reasons()
    run_at = run_at or datetime.now(timezone.utc)
    replace_table(
        to_trusted(raw_df.where(reasons == ""), run_at), trusted_dir, TRUSTED_TABLE
    )
    incomplete_df = to_trusted(raw_df.where(reasons != ""), run_at).withColumn(
        "reasons", reasons
    )
    return replace_table(incomplete_df, quarantine_dir, INCOMPLETE_CASES_TABLE)


def _quarantine_reasons() -> Column:
    """Return a row's failed completeness checks. The result is unaffected by cleaning."""

    def is_null_or_blank(name: str) -> Column:
        return isnull(name) | is_blank(col(name))

    return concat_ws(
        ",",
        when(is_null_or_blank(TYPE), "no_type"),
        when(is_null_or_blank(AGENCY), "no_agency"),
        when(parse_stamp(col(INGESTED_AT_TEXT)).isNull(), "bad_stamp"),
    )
