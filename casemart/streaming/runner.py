"""Shared checkpoint, state store and trigger configuration for streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casemart.sources import files
from casemart.sources.landing import Landing
from casemart.streaming import watcher

BatchHandler = Callable[[DataFrame, int], None]

_AQE_SETTING = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Each state partition has its own store, which commits files every batch regardless of its size.
_SMALL_STATE_PARTITIONS = 4

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint alongside its output to keep the two in sync.

    If `every` is a trigger interval such as "1 minute", the job runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    name: str
    output_dir: str
    every: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for `stream` with this job's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = files.child(self.output_dir, f"_checkpoints/{self.name}")
        return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to `handler`. The last batch may be replayed after a restart."""
        # Spark disables AQE for streaming queries, but `handler` runs ordinary batch jobs.
        aqe_settings = {_AQE_SETTING: stream.sparkSession.conf.get(_AQE_SETTING)}

        def handle_with_aqe(batch: DataFrame, batch_id: int) -> None:
            with _override_settings(batch.sparkSession, aqe_settings):
                handler(batch, batch_id)

        return (
            self.writer(stream)
            .outputMode(output_mode)
            .foreachBatch(handle_with_aqe)
            .start()
        )

    def start_on_uploads(
        self, uploads: Landing | DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that reads a stream of archived uploads or polls a landing folder."""
        if isinstance(uploads, DataFrame):
            return self.start(uploads, handler)

        def poll_landing_folder(trigger_batch: DataFrame, batch_id: int) -> None:
            landing = replace(uploads, spark=trigger_batch.sparkSession)
            state_dir = files.child(self.output_dir, "_seen")
            watcher.handle_new_uploads(landing, state_dir, self.name, batch_id, handler)

        return self.start(
            watcher.create_trigger_stream(uploads.spark), poll_landing_folder
        )

    def start_aggregation(
        self,
        aggregation: DataFrame,
        handler: BatchHandler,
        output_mode: str,
        *,
        state_grows: bool = False,
    ) -> StreamingQuery:
        """Start a streaming aggregation. With `state_grows`, state defaults to on-disk RocksDB."""
        spark = aggregation.sparkSession
        if state_grows:
            state_settings = {
                _STATE_STORE_SETTING: spark.conf.get(
                    _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
                )
            }
        else:
            state_settings = {_SHUFFLE_PARTITIONS_SETTING: _SMALL_STATE_PARTITIONS}
        # A query copies the session's settings at startup, so they can be restored afterwards.
        with _query_start_lock, _override_settings(spark, state_settings):
            return self.start(
                aggregation, with_materialized_batch(handler), output_mode
            )


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` so each batch is computed exactly once, however many times it is read.

    An aggregation only updates its state when the batch is computed, so this must happen even when
    `handler` skips a replayed batch.
    """

    def handle_cached(batch: DataFrame, batch_id: int) -> None:
        batch.persist().count()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return handle_cached


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
