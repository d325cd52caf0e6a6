"""Streaming queries, each run until all available input in the dataset has been processed."""

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.reshape import empty_dataframe
from casemart.operators.star import StarSchema
from casemart.plans.merges import current_cases
from casemart.plans.stages import RAW_TABLE, TRUSTED_TABLE
from casemart.plans.star_store import open_star
from casemart.queries.landing import restored_landing
from casemart.schema import (
    ISSUES_TO_LABEL_COLUMN,
    RAW_SCHEMA,
    SOURCE_COLUMNS,
    SOURCE_FILE,
)
from casemart.sources import files
from casemart.sources.dataset import (
    read_published_star,
    table,
    read_table_stream,
    read_upload_archive,
)
from casemart.sources.merge_table import MergeTable
from casemart.sources.tables import read_table
from casemart.streaming import ingestion, monitors, notifications, requests
from casemart.workspace import new_scratch_path

_LOADED_COLUMNS = (
    "record_no",
    *SOURCE_COLUMNS,
    SOURCE_FILE,
    *ISSUES_TO_LABEL_COLUMN.values(),
)


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw layer with each CSV file that lands and return the final snapshot."""
    landing = restored_landing(spark, data_dir)
    raw_dir = new_scratch_path(spark, "raw")
    ingestion.ingest_on_arrival(spark, landing, raw_dir).awaitTermination()
    if not files.exists(spark, files.child(raw_dir, RAW_TABLE)):
        return empty_dataframe(spark, RAW_SCHEMA)
    return read_table(spark, raw_dir, RAW_TABLE, RAW_SCHEMA)


def stream_reupload_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files, replacing a file's rows on re-upload, and return the raw table."""
    raw_dir = new_scratch_path(spark, "raw")
    ingestion.mirror_uploads(
        restored_landing(spark, data_dir), raw_dir
    ).awaitTermination()
    return ingestion.read_mirrored_records(spark, raw_dir).select(
        "bucket", "object_key", *_LOADED_COLUMNS
    )


def load_on_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the objects named in notifications and return their requests, outcomes and rows."""
    events_df = read_table_stream(spark, data_dir, "arrival_events")
    raw_dir = new_scratch_path(spark, "raw")
    uploads_df = read_upload_archive(spark, data_dir)
    requests.load_on_notification(events_df, uploads_df, raw_dir).awaitTermination()
    loads_df = requests.read_requested_loads(spark, raw_dir)
    return loads_df.select(
        "bucket", "object_key", "upload_id", "outcome", "requests", *_LOADED_COLUMNS
    )


def stream_trusted_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each accepted upload to a trusted table exactly once and return the table."""
    uploads_df = read_table_stream(spark, data_dir, "landing_files")
    trusted_dir = new_scratch_path(spark, "trusted")
    ingestion.append_to_trusted(uploads_df, trusted_dir).awaitTermination()
    return read_table(spark, trusted_dir, TRUSTED_TABLE).drop("unknown_fields")


def stream_star_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed raw cases to a star schema and return its facts joined to the dimensions."""
    refined_dir = new_scratch_path(spark, "refined")
    ingestion.grow_star(
        read_table_stream(spark, data_dir, "raw_cases"), refined_dir
    ).awaitTermination()
    return open_star(spark, refined_dir).keyed_cases()


def stream_case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed raw cases, keeping the latest row per case, and return the table."""
    cases_table = current_cases(spark, new_scratch_path(spark, "trusted"))
    raw_df = read_table_stream(spark, data_dir, "raw_cases")
    ingestion.upsert_current_cases(raw_df, cases_table).awaitTermination()
    return cases_table.read()


def arrival_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record an outcome for each delivered notification and return the request log."""
    events_df = read_table_stream(spark, data_dir, "arrival_events")
    output_dir = new_scratch_path(spark, "dispatch")
    notifications.dispatch_arrivals(events_df, output_dir).awaitTermination()
    return read_table(spark, output_dir, notifications.REQUEST_LOG)


def stream_arrival_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notifications and return one request per uploaded CSV file."""
    events_df = read_table_stream(spark, data_dir, "arrival_events")
    output_dir = new_scratch_path(spark, "requests")
    notifications.request_once(events_df, output_dir).awaitTermination()
    return read_table(spark, output_dir, notifications.REQUESTS_TABLE)


def stream_missed_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match CSV uploads to notifications and report whether each had one in time."""
    output_dir = new_scratch_path(spark, "triggers")
    timeline_table = MergeTable.sized_for(
        table(spark, data_dir, "arrival_events"), output_dir, "timeline"
    )
    uploads_df = read_table_stream(spark, data_dir, "landing_files")
    events_df = read_table_stream(spark, data_dir, "arrival_events")
    notifications.match_triggers(
        uploads_df, events_df, timeline_table
    ).awaitTermination()
    return notifications.detect_missed_triggers(timeline_table.read())


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's CSV uploads into bursts and return the bursts."""
    bursts_table = MergeTable(
        spark, new_scratch_path(spark, "bursts"), "bursts", buckets=4
    )
    uploads_df = read_table_stream(spark, data_dir, "landing_files")
    monitors.detect_upload_bursts(uploads_df, bursts_table).awaitTermination()
    return bursts_table.read()


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed fact rows by type and agency and return the stored counts."""
    counts_table = MergeTable(
        spark, new_scratch_path(spark, "dashboard"), "counts", buckets=1
    )
    fact_df = read_table_stream(spark, data_dir, "pub_fato")
    star = StarSchema(fact_df, read_published_star(spark, data_dir).dimensions)
    monitors.count_cases(star, counts_table).awaitTermination()
    return counts_table.read()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the quality of streamed raw cases by ingestion day and return the stored metrics."""
    metrics_table = MergeTable(
        spark, new_scratch_path(spark, "quality"), "daily_figures", buckets=1
    )
    raw_df = read_table_stream(spark, data_dir, "raw_cases")
    monitors.monitor_daily_quality(raw_df, metrics_table).awaitTermination()
    return metrics_table.read()
