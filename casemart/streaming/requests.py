"""Load the objects referenced by upload notifications and log the outcome of each request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.csv_text import is_csv_name
from casemart.functions.instants import format_stamp
from casemart.operators.lookup import lookup_join
from casemart.operators.notices import with_first_notification
from casemart.operators.ordering import with_running_aggregates
from casemart.operators.raw_rows import to_raw_rows, unknown_fields
from casemart.operators.reshape import union_all
from casemart.plans.stages import RAW_TABLE
from casemart.sources.csv_uploads import check_uploads, is_accepted
from casemart.sources.tables import (
    append_batch_idempotent,
    read_append_table,
    read_table,
)
from casemart.streaming.runner import StreamJob
from casemart.workspace import materialize_to_parquet

NO_FILE = "no_file"
REQUEST_OUTCOMES_TABLE = "request_outcomes.parquet"
UPLOAD_OUTCOMES_TABLE = "judged_uploads.parquet"

_OBJECT_KEY_COLUMNS = ("bucket", "object_key")
_UPLOAD_OUTCOMES_SCHEMA = "upload_id bigint, outcome string"


def load_on_notification(
    events: DataFrame,
    uploads: DataFrame,
    raw_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """For each CSV notification, load the object version that was current when it was received.

    `uploads` is an upload archive. An upload is read on its first request and appended to the raw
    table if it passes validation. Each request is logged with the validation outcome, or `no_file`.
    """

    def load_batch(requests: DataFrame, batch_id: int) -> None:
        spark = requests.sparkSession
        resolved_requests = materialize_to_parquet(_with_upload_ids(requests, uploads))
        processed = read_append_table(
            spark, raw_dir, UPLOAD_OUTCOMES_TABLE, _UPLOAD_OUTCOMES_SCHEMA
        )
        new_ids = materialize_to_parquet(
            resolved_requests.select("upload_id").subtract(
                processed.select("upload_id")
            )
        )
        flagged_uploads = lookup_join(
            uploads, new_ids.withColumn("is_new", lit(True)), ["upload_id"]
        )
        validated = check_uploads(
            flagged_uploads.where("is_new").drop("is_new"), remember=True
        )

        # Write the raw rows first, so an upload is marked as processed only after it is loaded.
        records = validated.where(is_accepted()).records()
        timestamp = format_stamp(col("uploaded_at"))
        raw_df = to_raw_rows(records, timestamp, col("record_no"), unknown_fields())
        append_batch_idempotent(raw_df, raw_dir, RAW_TABLE, batch_id)
        upload_outcomes = validated.uploads.select(
            "upload_id", col("verdict").alias("outcome")
        )
        append_batch_idempotent(
            upload_outcomes, raw_dir, UPLOAD_OUTCOMES_TABLE, batch_id
        )
        processed = read_table(
            spark, raw_dir, UPLOAD_OUTCOMES_TABLE, _UPLOAD_OUTCOMES_SCHEMA
        )
        request_outcomes = lookup_join(resolved_requests, processed, ["upload_id"])
        append_batch_idempotent(
            request_outcomes.fillna({"outcome": NO_FILE}),
            raw_dir,
            REQUEST_OUTCOMES_TABLE,
            batch_id,
        )

    notifications = with_first_notification(events).where(is_csv_name(col("event_key")))
    job = StreamJob("load_on_notification", raw_dir, trigger_interval)
    return job.start(
        notifications.select("message_id", "received_at", *_OBJECT_KEY_COLUMNS),
        load_batch,
    )


def read_requested_loads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the loaded rows with their upload's `outcome` and number of `requests`.

    Uploads that loaded no rows and missing objects each get a single row with null record columns.
    """
    request_log = read_table(spark, raw_dir, REQUEST_OUTCOMES_TABLE)
    raw_df = read_table(spark, raw_dir, RAW_TABLE)
    request_counts = request_log.groupBy(*_OBJECT_KEY_COLUMNS, "upload_id", "outcome")
    request_counts = materialize_to_parquet(
        request_counts.agg(count("*").alias("requests"))
    )
    loaded = lookup_join(
        raw_df, request_counts.dropna(subset="upload_id"), ["upload_id"]
    )
    first_records = raw_df.where(col("record_no") == 1)
    uploads_without_rows = request_counts.dropna(subset="upload_id").join(
        first_records, "upload_id", "left_anti"
    )
    return union_all(
        [request_counts.where(isnull("upload_id")), uploads_without_rows, loaded]
    )


def _with_upload_ids(requests: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add the `upload_id` of the object's latest upload at or before each request (as-of join)."""
    timeline = union_all(
        [
            requests.withColumn("at", col("received_at")),
            uploads.select(
                *_OBJECT_KEY_COLUMNS, "upload_id", col("uploaded_at").alias("at")
            ),
        ]
    )
    is_request = col("upload_id").isNull()
    aggregates = {"latest": (F.max, when(~is_request, struct("at", "upload_id")))}
    order = ["at", is_request, "upload_id", "message_id"]
    resolved_requests = with_running_aggregates(
        materialize_to_parquet(timeline), order, aggregates, within=_OBJECT_KEY_COLUMNS
    ).where(is_request)
    return resolved_requests.select(*requests.columns, "latest.upload_id")
