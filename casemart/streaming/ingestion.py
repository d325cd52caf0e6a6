"""Streaming ingestion of files and rows into the raw, trusted and refined layers."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.instants import format_stamp
from casemart.operators.cleaning import clean, with_parsed_timestamp
from casemart.operators.lookup import lookup_join
from casemart.operators.raw_rows import to_raw_rows, unknown_fields
from casemart.operators.upload_checks import record_counts
from casemart.plans.merges import merge_cases
from casemart.plans.stages import TRUSTED_TABLE, write_raw_layer
from casemart.plans.star_store import STAR_INPUT_COLUMNS, append_to_star, ensure_star
from casemart.schema import FREE_TEXT_COLUMNS
from casemart.sources import files
from casemart.sources.csv_uploads import UPLOAD_COLUMNS, check_uploads, is_accepted
from casemart.sources.folding_table import SegmentedTable
from casemart.sources.landing import Landing, resolve_landing
from casemart.sources.tables import append_batch_idempotent
from casemart.streaming.runner import StreamJob
from casemart.workspace import checkpoint_eagerly

ARRIVAL_LOG = "arrival_log.parquet"
REJECTED_UPLOADS_TABLE = "refused_uploads.parquet"
LOADED, SUPERSEDED = "loaded", "superseded"

_OBJECT_KEY_COLUMNS = ("bucket", "object_key")
_SNAPSHOT_FILE = "_snapshot.json"


def ingest_on_arrival(
    spark: SparkSession,
    landing: Landing | str,
    raw_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Watch a landing directory and load the latest valid CSV file into the raw layer.

    Each valid file overwrites the snapshot and its report, timestamped with the upload time, unless
    a newer upload has already arrived. Every upload is logged with its number of `records` and its
    `outcome`: loaded, superseded, or the rejection reason.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = checkpoint_eagerly(record_counts(check_uploads(batch_df)))
        snapshot_file = files.child(raw_dir, _SNAPSHOT_FILE)
        loaded_version = json.loads(files.read_text(spark, snapshot_file) or "[]")
        latest = _get_latest_upload(counts_df.where(is_accepted()))
        is_loaded = lit(False)
        if latest and [latest.micros, latest.upload_id] >= loaded_version:
            is_loaded = col("upload_id") == latest.upload_id
            checked = check_uploads(batch_df.where(is_loaded), remember=True)
            # Checkpoint the content first, as the sender may overwrite the file at any time.
            checkpointed = replace(checked, pieces=checkpoint_eagerly(checked.pieces))
            write_raw_layer(checkpointed, is_accepted(), raw_dir, latest.stamp)
            files.write_text(
                spark, snapshot_file, [json.dumps([latest.micros, latest.upload_id])]
            )
        outcome = when(is_loaded, LOADED).when(is_accepted(), SUPERSEDED)
        log_df = counts_df.withColumn("outcome", outcome.otherwise(col("verdict")))
        append_batch_idempotent(log_df.drop("verdict"), raw_dir, ARRIVAL_LOG, batch_id)

    return StreamJob("ingest", raw_dir, trigger_interval).start_on_uploads(
        resolve_landing(spark, landing), ingest_batch
    )


def append_to_trusted(
    uploads: Landing | DataFrame, trusted_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the cleaned records of every accepted upload to the trusted table, exactly once.

    Unknown columns are preserved in the `unknown_fields` map, and rejected uploads are logged.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked = check_uploads(batch_df, remember=True)
        records_df = checked.where(is_accepted()).records()
        rows = to_raw_rows(
            records_df, format_stamp(col("uploaded_at")), unknown_fields()
        )
        append_batch_idempotent(clean(rows), trusted_dir, TRUSTED_TABLE, batch_id)
        _log_rejected_uploads(checked.uploads, trusted_dir, batch_id)

    return StreamJob(
        "append_to_trusted", trusted_dir, trigger_interval
    ).start_on_uploads(uploads, append_batch)


def mirror_uploads(
    uploads: Landing | DataFrame, raw_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a raw table with the records from each object's latest accepted upload.

    Re-uploading a file under the same name replaces only that file's rows. Rejected uploads are
    logged and leave the table unchanged. Read the table with `read_mirrored_records`.
    """
    # In a live directory the current file is the latest, even if a copy tool set an older mtime.
    is_live = isinstance(uploads, Landing) and not uploads.restored

    def upsert_objects(batch_df: DataFrame, batch_id: int) -> None:
        checked = check_uploads(batch_df, remember=True)
        arrival_order = lit(batch_id if is_live else 0).cast("bigint").alias("seen")
        version = struct(arrival_order, "uploaded_at", "upload_id").alias("version")
        accepted = checked.where(is_accepted())
        latest_df = _filter_latest_versions(
            accepted.uploads.select(*_OBJECT_KEY_COLUMNS, version)
        )
        # Keep the header row so that a version with no records still supersedes earlier ones.
        records_df = accepted.only(latest_df.select("version.upload_id")).records(
            with_header=True
        )
        extra_columns = (
            *map(col, _OBJECT_KEY_COLUMNS),
            col("record_no"),
            unknown_fields(),
            version,
        )
        rows = to_raw_rows(records_df, format_stamp(col("uploaded_at")), *extra_columns)
        _get_mirror_table(batch_df.sparkSession, raw_dir).add(rows, batch_id)
        _log_rejected_uploads(checked.uploads, raw_dir, batch_id)

    return StreamJob("mirror", raw_dir, trigger_interval).start_on_uploads(
        uploads, upsert_objects
    )


def read_mirrored_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the raw rows written by `mirror_uploads`, with `bucket`, `object_key` and `record_no`."""
    return (
        _get_mirror_table(spark, raw_dir)
        .read()
        .where(col("record_no") > 0)
        .drop("version")
    )


def grow_star(
    raw_df: DataFrame, refined_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream of raw rows to a new or existing star schema. Surrogate keys are stable."""
    cases_df = with_parsed_timestamp(clean(raw_df).select(*STAR_INPUT_COLUMNS))
    ensure_star(raw_df.sparkSession, refined_dir)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_to_star(batch_df, refined_dir, f"stream-{batch_id}")

    return StreamJob("grow_star", refined_dir, trigger_interval).start(
        cases_df, append_batch
    )


def upsert_current_cases(
    raw_df: DataFrame, cases_table: SegmentedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw rows into the current cases table; see `merge_cases`."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_cases(cases_table, batch_df)

    # Column pruning within a micro-batch is not pushed down to the source, so drop free text here.
    pruned_df = raw_df.drop(*FREE_TEXT_COLUMNS)
    return StreamJob("current_cases", cases_table.folder, trigger_interval).start(
        pruned_df, merge_batch
    )


def _get_mirror_table(spark: SparkSession, raw_dir: str) -> SegmentedTable:
    return SegmentedTable(spark, raw_dir, "current_files", _filter_latest_versions)


def _filter_latest_versions(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy(*_OBJECT_KEY_COLUMNS).agg(F.max("version").alias("latest"))
    return (
        lookup_join(rows, latest_df, _OBJECT_KEY_COLUMNS)
        .where(col("version") == col("latest"))
        .drop("latest")
    )


def _log_rejected_uploads(verdicts_df: DataFrame, folder: str, batch_id: int) -> None:
    rejected_df = verdicts_df.where(~is_accepted()).select(*UPLOAD_COLUMNS, "verdict")
    append_batch_idempotent(
        rejected_df.hint("rebalance"), folder, REJECTED_UPLOADS_TABLE, batch_id
    )


def _get_latest_upload(uploads_df: DataFrame) -> Row | None:
    upload_times_df = uploads_df.select(
        unix_micros("uploaded_at").alias("micros"),
        "upload_id",
        format_stamp(col("uploaded_at")).alias("stamp"),
    )
    return upload_times_df.orderBy(desc("micros"), desc("upload_id")).first()
