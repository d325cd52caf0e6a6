"""Validate uploaded CSV files and split them into records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    bool_or,
    col,
    explode,
    first,
    lit,
    posexplode,
    size,
    transform,
    try_validate_utf8,
    when,
)

from casemart.functions import csv_text
from casemart.operators.lookup import lookup_join
from casemart.operators.reshape import union_all
from casemart.schema import AGENCY, ISSUES_TO_LABEL_COLUMN, SUBJECT, TYPE
from casemart.sources import csv_blocks
from casemart.sources.folders import with_content
from casemart.sources.landing import split_by_size
from casemart.workspace import checkpoint_eagerly, materialize_to_parquet

# Upload validation statuses (the `verdict` column), in evaluation order.
NOT_CSV = "not_csv"
BAD_ENCODING = "bad_encoding"
EMPTY = "empty"
NO_TYPE = "no_type"
OPEN_QUOTE = "open_quote"
LONG_RECORD = "long_record"
ACCEPTED = "accepted"

UPLOAD_COLUMNS = ("upload_id", "object_key", "uploaded_at")


class RejectedUploadError(ValueError):
    """Raised when an upload fails validation in a job that must load every file."""


@dataclass(frozen=True)
class CheckedUploads:
    """Uploads with their parsed `header` and validation status (`verdict`).

    `uploads` has one row per upload. `pieces` adds the `text` in one or more record-aligned
    chunks, each with the index of its `first_record`. The header is record 0.
    """

    uploads: DataFrame
    pieces: DataFrame

    def where(self, condition: Column) -> "CheckedUploads":
        """Filter by a condition on the columns of `uploads`."""
        return CheckedUploads(
            self.uploads.where(condition), self.pieces.where(condition)
        )

    def only(self, selected_df: DataFrame) -> "CheckedUploads":
        """Keep the uploads in `selected_df`, which must list each `upload_id` only once."""
        flags_df = materialize_to_parquet(
            selected_df.select("upload_id", lit(True).alias("is_chosen"))
        )
        flagged_dfs = (
            lookup_join(df, flags_df, ["upload_id"])
            for df in (self.uploads, self.pieces)
        )
        return CheckedUploads(
            *(df.where("is_chosen").drop("is_chosen") for df in flagged_dfs)
        )

    def records(self, with_header: bool = False) -> DataFrame:
        """Return one row per record: `record_no`, the raw `record`, `fields` and their `values`."""
        exploded_records = posexplode(csv_text.split_records(col("text"))).alias(
            "index", "record"
        )
        return (
            self.pieces.select(*self.uploads.columns, "first_record", exploded_records)
            .withColumn("record_no", col("first_record") + col("index"))
            .where(col("record_no") >= (0 if with_header else 1))
            .withColumn("fields", csv_text.split_fields(col("record")))
            .withColumn("values", csv_text.field_values(col("fields")))
            .drop("first_record", "index")
        )


def check_uploads(
    uploads_df: DataFrame,
    block_bytes: int = csv_blocks.BLOCK_BYTES,
    *,
    remember: bool = False,
) -> CheckedUploads:
    """Validate each upload from a landing directory or an archive table.

    Regular-sized uploads are validated where they are read, without a shuffle. Large uploads are
    validated and read in parallel blocks. Set `remember` when reusing the result: it eagerly
    materializes the validation statuses so that each file is validated only once.
    """
    regular_df, large_df = split_by_size(uploads_df)
    checked_regular = _check_whole_files(regular_df, remember)
    if large_df is None:
        return checked_regular
    checked_large = _check_in_blocks(large_df, block_bytes)
    return CheckedUploads(
        union_all([checked_regular.uploads, checked_large.uploads]),
        union_all([checked_regular.pieces, checked_large.pieces]),
    )


def is_accepted() -> Column:
    """Return a predicate for uploads that passed validation."""
    return col("verdict") == ACCEPTED


def is_star_ready() -> Column:
    """Return a predicate for accepted uploads with every column the star schema requires."""
    missing_columns = array_except(
        lit([SUBJECT, AGENCY, *ISSUES_TO_LABEL_COLUMN]), "header"
    )
    return is_accepted() & (size(missing_columns) == 0)


def require_all(uploads_df: DataFrame, condition: Column) -> None:
    """Raise `RejectedUploadError` if any checked uploads fail `condition`, naming one of them."""
    if rejected := uploads_df.where(~condition).first():
        raise RejectedUploadError(
            f"{rejected.object_key} cannot be loaded ({rejected.verdict})"
        )


def _validation_status(
    is_utf8: Column, is_well_formed: Column, has_unclosed_quote: Column
) -> Column:
    status = (
        when(~csv_text.is_csv_name(col("object_key")), NOT_CSV)
        .when(~is_utf8, BAD_ENCODING)
        .when(col("header").isNull(), EMPTY)
        .when(~array_contains("header", TYPE), NO_TYPE)
        .when(is_well_formed, ACCEPTED)
        .when(has_unclosed_quote, OPEN_QUOTE)
        .otherwise(LONG_RECORD)
    )
    # The explode stops Spark from inlining the expression in every filter and rescanning the text.
    return explode(array(status))


def _check_whole_files(uploads_df: DataFrame, remember: bool) -> CheckedUploads:
    text = col("text")
    is_file_listing = "content" not in uploads_df.columns

    def with_text(df: DataFrame) -> DataFrame:
        csv_content = when(csv_text.is_csv_name(col("object_key")), col("content"))
        return (
            (with_content(df) if is_file_listing else df)
            .withColumn("text", try_validate_utf8(csv_content.cast("string")))
            .withColumn("text", csv_text.strip_byte_order_mark(text))
            .drop("content")
        )

    is_well_formed = csv_text.is_well_formed(text, size("header"))
    status = _validation_status(
        text.isNotNull(), is_well_formed, csv_text.has_unclosed_quote(text)
    )
    chunks_df = with_text(uploads_df).withColumn("header", csv_text.header_names(text))
    chunks_df = chunks_df.withColumn("verdict", status)
    checked_df = chunks_df.drop("text")
    if remember and is_file_listing:
        checked_df = checkpoint_eagerly(checked_df)
        chunks_df = with_text(checked_df)
    elif remember:
        checked_df = materialize_to_parquet(checked_df)
        statuses_df = checked_df.select("upload_id", "header", "verdict")
        chunks_df = with_text(lookup_join(uploads_df, statuses_df, ["upload_id"]))
    return CheckedUploads(
        checked_df, chunks_df.withColumn("first_record", lit(0).cast("bigint"))
    )


def _check_in_blocks(uploads_df: DataFrame, block_bytes: int) -> CheckedUploads:
    text = col("text")
    field_counts = transform(
        "records", lambda record: size(csv_text.split_fields(record))
    )
    range_stats_df = (
        csv_blocks.read_ranges(csv_blocks.record_ranges(uploads_df, block_bytes))
        .withColumn("text", csv_blocks.range_text())
        .withColumn("records", csv_text.split_records(text))
        .select(
            *uploads_df.columns,
            "start",
            "stop",
            "is_utf8",
            csv_text.header_names(text).alias("header"),
            csv_text.has_unclosed_quote(text).alias("open_quote"),
            size("records").alias("records"),
            array_max(field_counts).alias("width"),
        )
    )

    running_window = Window.partitionBy("upload_id").orderBy("start", "stop")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_well_formed = ~col("open_quote") & (col("width") <= size("header"))
    ranges_df = checkpoint_eagerly(
        range_stats_df.withColumns(
            {
                "header": first("header", ignorenulls=True).over(file_window),
                "open_quote": bool_or("open_quote").over(file_window),
                "width": F.max("width").over(file_window),
                "first_record": F.sum("records").over(running_window) - col("records"),
            }
        ).withColumn(
            "verdict",
            _validation_status(col("is_utf8"), is_well_formed, col("open_quote")),
        )
    )

    metadata_columns = [*uploads_df.columns, "header", "verdict"]
    chunks_df = csv_blocks.read_ranges(ranges_df).withColumn(
        "text", csv_blocks.range_text()
    )
    return CheckedUploads(
        ranges_df.where(col("start") == 0).select(*metadata_columns),
        chunks_df.select(*metadata_columns, "first_record", "text"),
    )
