"""Convert upload notifications to ingestion requests and detect uploads with no notification."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    current_timestamp,
    desc,
    explode,
    expr,
    floor,
    format_string,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.csv_text import is_csv_name
from casemart.functions.text import file_basename
from casemart.operators.notices import parse_notifications, with_first_notification
from casemart.operators.ordering import with_running_aggregates
from casemart.sources import files
from casemart.sources.merge_table import MergeTable
from casemart.sources.tables import append_batch_idempotent
from casemart.streaming.runner import StreamJob, with_materialized_batch

REQUEST_LOG = "request_log.parquet"
REQUESTS_TABLE = "requests.parquet"


def classify_notifications(events: DataFrame) -> DataFrame:
    """Classify each message as `start`, `ignore` or `invalid` based on its first record."""
    key = col("event_key")
    outcome = (
        when(key.isNull(), "invalid")
        .when(is_csv_name(key), "start")
        .otherwise("ignore")
    )
    return with_first_notification(events).select(
        "message_id",
        "received_at",
        outcome.alias("outcome"),
        "bucket",
        key,
        when(is_csv_name(key), format_string("s3://%s/%s", "bucket", key)).alias(
            "input_path"
        ),
        when(key.isNotNull(), col("records") - 1).alias("unread_records"),
    )


def dispatch_arrivals(
    events: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append classified notifications to the request log, exactly once via Spark's file sink."""
    writer = StreamJob("dispatch", output_dir, trigger_interval).writer(
        classify_notifications(events)
    )
    return writer.start(files.child(output_dir, REQUEST_LOG), "parquet")


def request_once(
    events: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append one ingestion request per CSV upload, even with late or duplicate notifications.

    Duplicates can arrive arbitrarily late, so the state store keeps one small entry per upload on
    disk. Deduplication uses an aggregation because, unlike `dropDuplicates`, it combines bursts of
    duplicates before the shuffle.
    """
    upload_keys = ("bucket", "object_key", "sequencer")
    seen_uploads = (
        parse_notifications(events)
        .where(is_csv_name(col("object_key")))
        .withColumn("batch_time", current_timestamp())
        .groupBy(*upload_keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def append_requests(batch: DataFrame, batch_id: int) -> None:
        source_file = file_basename(col("object_key")).alias("source_file")
        requests = (
            batch.where("is_new").select(*upload_keys, source_file).hint("rebalance")
        )
        append_batch_idempotent(requests, output_dir, REQUESTS_TABLE, batch_id)

    job = StreamJob("request_once", output_dir, trigger_interval)
    return job.start_aggregation(
        seen_uploads, append_requests, "update", state_grows=True
    )


def match_triggers(
    uploads: DataFrame,
    events: DataFrame,
    timeline: MergeTable,
    trigger_interval: str | None = None,
    max_delay: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Match each CSV upload to its notifications within `max_delay`; see `detect_missed_triggers`.

    A stream-stream join would need a watermark, which drops late rows, and would pair every upload
    of a key with every notification. Instead, both streams are merged into one timeline table,
    bucketed into slots of length `max_delay`. Each notification is written to its own slot and the
    previous one, so every slot is self-contained and a batch recomputes only the affected days.
    """
    delay = max_delay // timedelta(microseconds=1)
    key_columns = ("bucket", "object_key")
    upload_times = uploads.select(
        *key_columns, unix_micros("uploaded_at").alias("micros"), "upload_id"
    )
    notifications = with_first_notification(events)
    delivery_times = notifications.select(
        *key_columns, unix_micros("received_at").alias("micros")
    )
    slot = expr(f"(micros - pmod(micros, {delay})) div {delay}")
    delivery_slots = delivery_times.withColumn("slot", explode(array(slot, slot - 1)))
    entries = (
        upload_times.withColumn("slot", slot)
        .unionByName(delivery_slots, allowMissingColumns=True)
        .where(is_csv_name(col("object_key")))
        .withColumn("deliveries", col("upload_id").isNull().cast("bigint"))
        .withColumn("day", floor(col("slot") * (max_delay / timedelta(days=1))))
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        timeline.merge(
            batch, ["day"], partial(_recount_triggers, delay=delay), batch_id
        )

    return StreamJob("match_triggers", timeline.folder, trigger_interval).start(
        entries, with_materialized_batch(merge_batch)
    )


def detect_missed_triggers(timeline: DataFrame) -> DataFrame:
    """Return the trigger count, first trigger time and `missed` flag for each CSV upload."""
    return timeline.dropna(subset="upload_id").select(
        "upload_id", "triggers", "triggered_at", (col("triggers") == 0).alias("missed")
    )


def _recount_triggers(kept: DataFrame, incoming: DataFrame, delay: int) -> DataFrame:
    """Recompute each upload's trigger count from running totals in descending time order.

    The count is the deliveries at or after the upload, minus those over `delay` microseconds later.
    The running totals are range-partitioned, so a skewed object key is spread across tasks.
    """
    group_columns = [name for name in incoming.columns if name != "deliveries"]
    is_delivery = col("upload_id").isNull()
    signs = when(is_delivery, lit([1])).otherwise(lit([1, -1]))
    sweep_points = (
        kept.select(incoming.columns)
        .unionByName(incoming)
        .groupBy(*group_columns)
        .agg(F.sum("deliveries").alias("deliveries"))
        .withColumn("sign", explode(signs))
        .withColumn("at", col("micros") + when(col("sign") < 0, delay + 1).otherwise(0))
    )
    aggregates = {
        "later": (F.sum, col("deliveries")),
        "next": (F.min, when(is_delivery, timestamp_micros("micros"))),
    }
    order = [desc("at"), asc_nulls_first("upload_id")]
    trigger_count = F.sum(col("sign") * col("later"))
    return (
        with_running_aggregates(
            sweep_points, order, aggregates, within=["bucket", "object_key", "slot"]
        )
        .groupBy(*group_columns, "deliveries")
        .agg(
            trigger_count.alias("triggers"),
            when(trigger_count > 0, F.min("next")).alias("triggered_at"),
        )
    )
