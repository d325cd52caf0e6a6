"""Poll a landing folder for new uploads, including files that are overwritten in place.

Spark's file source reads each path once and skips hidden file names, so the stream here only
supplies triggers and batch IDs. Each trigger lists the folder and compares it with a table of seen
uploads. New uploads are recorded before processing, so a replayed batch gets the same uploads.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casemart.sources.folders import ChangedFileError, repartition_by_file_size
from casemart.sources.landing import Landing
from casemart.sources.tables import (
    append_batch_idempotent,
    is_from_batch,
    has_batch,
    read_append_table,
)

_SEEN_UPLOADS_SCHEMA = "upload_id bigint"
_MAX_ATTEMPTS = 10


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits a one-row micro-batch on every trigger."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def handle_new_uploads(
    landing: Landing,
    state_dir: str,
    seen_table: str,
    batch_id: int,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Pass a batch's uploads to `handler`, retrying without any overwritten during processing.

    The new version of an overwritten file is picked up by the next batch.
    """
    for attempts_left in reversed(range(_MAX_ATTEMPTS)):
        try:
            if (
                uploads := _get_new_uploads(landing, state_dir, seen_table, batch_id)
            ) is not None:
                handler(uploads, batch_id)
            return
        except Exception as error:
            # Spark propagates task exceptions only as text, so match on the class name.
            if not attempts_left or ChangedFileError.__name__ not in str(error):
                raise


def _get_new_uploads(
    landing: Landing, state_dir: str, seen_table: str, batch_id: int
) -> DataFrame | None:
    """Return the batch's uploads that still exist, or None if nothing is new after batch 0."""
    spark, uploads = landing.spark, landing.uploads()
    if not has_batch(spark, state_dir, seen_table, batch_id):
        seen_ids = read_append_table(spark, state_dir, seen_table, _SEEN_UPLOADS_SCHEMA)
        new_ids = uploads.select("upload_id").join(seen_ids, "upload_id", "left_anti")
        if batch_id > 0 and new_ids.isEmpty():
            return None
        append_batch_idempotent(
            new_ids.hint("rebalance"), state_dir, seen_table, batch_id
        )
        if batch_id == 0:
            return uploads
    batch_upload_ids = read_append_table(
        spark, state_dir, seen_table, _SEEN_UPLOADS_SCHEMA
    ).where(is_from_batch(batch_id))
    return repartition_by_file_size(
        uploads.join(batch_upload_ids, "upload_id", "left_semi")
    )
