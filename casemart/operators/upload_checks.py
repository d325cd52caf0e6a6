"""Validation and profiling reports for files in the landing zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_size,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    when,
)

from casemart.functions import csv_text
from casemart.schema import SOURCE_COLUMNS
from casemart.sources.csv_uploads import (
    BAD_ENCODING,
    EMPTY,
    LONG_RECORD,
    NOT_CSV,
    OPEN_QUOTE,
    UPLOAD_COLUMNS,
    CheckedUploads,
    is_accepted,
    is_star_ready,
)

# Regex patterns used for type inference.
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def file_validation_results(checked: CheckedUploads) -> DataFrame:
    """Return each upload's validation verdict.

    Accepted uploads also get a record count, a count of records with fewer fields than the header,
    and a `star_ready` flag.
    """
    records = when(is_accepted(), csv_text.split_records(col("text")))
    short_records = F.filter(
        "records", lambda record: size(csv_text.split_fields(record)) < size("header")
    )
    return (
        checked.pieces.withColumn("records", records)
        .select(
            "upload_id",
            "verdict",
            when(is_accepted(), is_star_ready()).alias("star_ready"),
            array_size("records").alias("with_header"),
            array_size(short_records).alias("short"),
        )
        .groupBy("upload_id", "verdict")
        .agg(
            (F.sum("with_header") - 1).alias("records"),
            F.sum("short").alias("short_records"),
            bool_and("star_ready").alias("star_ready"),
        )
    )


def record_counts(checked: CheckedUploads) -> DataFrame:
    """Return each upload with its verdict and, if accepted, its number of `records`."""
    chunk_record_count = when(is_accepted(), size(csv_text.split_records(col("text"))))
    return checked.pieces.groupBy(*UPLOAD_COLUMNS, "verdict").agg(
        (F.sum(chunk_record_count) - 1).alias("records")
    )


def record_rejection_reason() -> Column:
    """Return the rejection reason for a record of a malformed upload, or null if it is valid."""
    is_unterminated = (col("verdict") == OPEN_QUOTE) & csv_text.has_unclosed_quote(
        col("record")
    )
    return when(is_unterminated, OPEN_QUOTE).when(
        size("fields") > size("header"), LONG_RECORD
    )


def detect_header_drift(checked: CheckedUploads) -> DataFrame:
    """Report missing, extra and reordered columns for uploads with an unexpected header."""
    header = col("header")
    expected = lit(list(SOURCE_COLUMNS))

    def is_extra(name: Column, index: Column) -> Column:
        return ~array_contains(expected, name) | (array_position(header, name) <= index)

    has_header = ~col("verdict").isin(NOT_CSV, BAD_ENCODING, EMPTY)
    is_reordered = array_intersect(header, expected) != array_intersect(
        expected, header
    )
    return checked.uploads.where(has_header & (header != expected)).select(
        "upload_id",
        size(header).alias("header_fields"),
        array_join(array_except(expected, header), ",").alias("missing_columns"),
        concat_ws(",", F.filter(header, is_extra)).alias("extra_columns"),
        is_reordered.alias("reordered"),
    )


def narrowest_type(value: Column) -> Column:
    """Return an aggregate that infers the narrowest type fitting all of a group's non-null strings."""
    is_integer = value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    non_null_count = count(value)
    return (
        when(non_null_count == 0, "empty")
        .when(count_if(value.rlike(BOOLEAN_PATTERN)) == non_null_count, "boolean")
        .when(count_if(is_integer) == non_null_count, "integer")
        .when(count_if(value.rlike(DECIMAL_PATTERN)) == non_null_count, "double")
        .otherwise("string")
    )


def infer_schemas(checked: CheckedUploads) -> DataFrame:
    """Return the inferred type, non-null count and null count per column of each accepted upload."""
    non_null_count = count("value")
    # Include the header as a record with no values, so header-only files still report their columns.
    is_data_row = col("record_no") > 0
    return (
        checked.where(is_accepted())
        .records(with_header=True)
        .select("*", posexplode("header").alias("n", "column_name"))
        .withColumn("value", when(is_data_row, get("values", "n")))
        .groupBy("upload_id", (col("n") + 1).alias("position"), "column_name")
        .agg(
            narrowest_type(col("value")).alias("inferred_type"),
            non_null_count.alias("present"),
            (count_if(is_data_row) - non_null_count).alias("missing"),
        )
    )
