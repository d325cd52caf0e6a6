"""Incrementally updated streaming metrics. Late-arriving rows are never dropped."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from casemart.functions.csv_text import is_csv_name
from casemart.functions.instants import utc_date
from casemart.functions.text import is_blank, is_flagged
from casemart.operators.cleaning import with_parsed_timestamp, with_safety_labels
from casemart.operators.star import DIM_AGENCY, DIM_TYPE, StarSchema
from casemart.schema import AGENCY, INGESTED_AT_TS, PROMPT_LABEL, RESPONSE_LABEL, TYPE
from casemart.sources.merge_table import MergeTable
from casemart.streaming.runner import StreamJob, with_materialized_batch

_SENDER_KEY_COLUMNS = ("bucket", "sender")


def count_cases(
    star: StarSchema, counts_table: MergeTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `cases` counts by type and agency for a star schema with a streaming fact table.

    The state is one counter per key pair; dimension names are joined after aggregation.
    """
    counts_by_key_df = star.fact.groupBy(DIM_TYPE.key, DIM_AGENCY.key).agg(
        count("*").alias("cases")
    )

    def upsert_batch(totals_df: DataFrame, batch_id: int) -> None:
        enriched_df = StarSchema(totals_df, star.dimensions).wide(TYPE, AGENCY)
        counts_by_name_df = enriched_df.groupBy(TYPE, AGENCY).agg(
            F.sum("cases").alias("cases")
        )
        _upsert(counts_table, counts_by_name_df, [TYPE, AGENCY])

    job = StreamJob("count_cases", counts_table.folder, trigger_interval)
    return job.start_aggregation(counts_by_key_df, upsert_batch, "complete")


def monitor_daily_quality(
    raw_df: DataFrame, metrics_table: MergeTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of rows, missing types and agencies, and safety flags per UTC ingestion day.

    The state is one row per day, so it needs no watermark.
    """
    required_columns = {"missing_type": F.col(TYPE), "missing_agency": F.col(AGENCY)}
    label_columns = {
        "flagged_prompts": F.col(PROMPT_LABEL),
        "flagged_responses": F.col(RESPONSE_LABEL),
    }
    daily_metrics_df = (
        with_parsed_timestamp(with_safety_labels(raw_df))
        .groupBy(utc_date(F.col(INGESTED_AT_TS)).alias("load_day"))
        .agg(
            count("*").alias("total_rows"),
            *(
                count_if(col.isNull() | is_blank(col)).alias(name)
                for name, col in required_columns.items()
            ),
            *(
                count_if(is_flagged(label)).alias(name)
                for name, label in label_columns.items()
            ),
        )
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        _upsert(metrics_table, updates_df, ["load_day"])

    job = StreamJob("daily_quality", metrics_table.folder, trigger_interval)
    return job.start_aggregation(daily_metrics_df, upsert_batch, "update")


def detect_upload_bursts(
    uploads_df: DataFrame,
    bursts_table: MergeTable,
    trigger_interval: str | None = None,
    gap: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Sessionize each sender's CSV uploads into bursts with at most `gap` between uploads.

    A late upload can extend a stored burst or merge two, which a watermarked session window cannot.
    """
    gap_micros = gap // timedelta(microseconds=1)
    key = F.col("object_key")
    singles = uploads_df.where(is_csv_name(key)).select(
        "bucket",
        when(key.contains("/"), substring_index(key, "/", 1))
        .otherwise("")
        .alias("sender"),
        F.col("uploaded_at").alias("first_at"),
        F.col("uploaded_at").alias("last_at"),
        lit(1).cast("bigint").alias("uploads"),
        octet_length("content").cast("bigint").alias("total_bytes"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        bursts_table.merge(
            batch_df,
            _SENDER_KEY_COLUMNS,
            partial(_merge_bursts, gap=gap_micros),
            batch_id,
        )

    return StreamJob("upload_bursts", bursts_table.folder, trigger_interval).start(
        singles, with_materialized_batch(merge_batch)
    )


def _upsert(table: MergeTable, totals_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert running totals. They overwrite earlier values, so replaying a batch is idempotent."""

    def replace_matching_rows(kept: DataFrame, incoming_df: DataFrame) -> DataFrame:
        incoming_keys_df = incoming_df.select(struct(*keys).alias("replaced"))
        unmatched_df = kept.join(
            incoming_keys_df, struct(*keys) == F.col("replaced"), "left_anti"
        )
        return unmatched_df.unionByName(incoming_df)

    table.merge(totals_df, keys, replace_matching_rows)


def _merge_bursts(kept: DataFrame, singles: DataFrame, gap: int) -> DataFrame:
    """Merge stored bursts and new uploads that overlap or are at most `gap` microseconds apart.

    Uploads in the same `gap`-long time slot always share a burst, so they are pre-aggregated. This
    bounds each sender's window partition by the number of time slots, regardless of upload volume.
    """
    start_micros = unix_micros("first_at")
    end_micros = unix_micros("last_at")
    agg_exprs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("uploads").alias("uploads"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    slots_df = singles.groupBy(
        *_SENDER_KEY_COLUMNS, (start_micros - pmod(start_micros, gap)).alias("slot")
    ).agg(*agg_exprs)
    sender_window = Window.partitionBy(*_SENDER_KEY_COLUMNS).orderBy("first_at")
    burst_cutoff = (
        F.max(end_micros).over(sender_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    return (
        kept.unionByName(slots_df.drop("slot"))
        .withColumn("is_apart", start_micros > burst_cutoff)
        .withColumn("burst", count_if("is_apart").over(sender_window))
        .groupBy(*_SENDER_KEY_COLUMNS, "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )
