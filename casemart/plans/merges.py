"""Idempotent merges of new loads into stored tables. Loads may be replayed or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from casemart.functions.instants import utc_month
from casemart.operators.cleaning import (
    clean,
    count_cleaned_variants,
    with_parsed_timestamp,
)
from casemart.operators.lookup import lookup_join
from casemart.operators.star import DIM_AGENCY, StarSchema
from casemart.plans.star_store import add_members, largest_keys
from casemart.schema import (
    AGENCY,
    CASE_ID,
    INGESTED_AT_TS,
    LOAD_KEY,
    PROMPT_LABEL,
    RESPONSE_LABEL,
    SOURCE_FILE,
    INGESTED_AT_TEXT,
    SUBJECT,
    TYPE,
    require_columns,
)
from casemart.sources.folding_table import SegmentedTable
from casemart.sources.merge_table import MergeTable
from casemart.sources.tables import read_table
from casemart.workspace import checkpoint_eagerly, materialize_to_parquet

# Columns stored for a case's current state. They also break timestamp ties, in this order.
CASE_STATE = (TYPE, AGENCY, SUBJECT, PROMPT_LABEL, RESPONSE_LABEL)
FIRST_SEEN = "first_ingested_at"
MERGE_NO = "_merge_no"
SUMMARY_KEY = ("month_start", TYPE, AGENCY)


def latest_loads(spark: SparkSession, base_dir: str) -> SegmentedTable:
    """Open the trusted table that holds each file's latest load, tagged with its `_merge_no`."""
    return SegmentedTable(spark, base_dir, "latest_loads", _latest_loads)


def merge_file_loads(table: SegmentedTable, raw: DataFrame) -> None:
    """Merge complete loads into the `latest_loads` table, writing roughly the size of the input.

    Loads of a file that share a timestamp are all kept, and an unparseable timestamp sorts earliest.
    A replayed load replaces its previous copy.
    """
    table.add(_latest_loads(clean(raw).withColumn(MERGE_NO, lit(table.additions()))))


def current_cases(spark: SparkSession, base_dir: str) -> SegmentedTable:
    """Open the table that holds each case's latest record and first ingestion timestamp."""
    return SegmentedTable(spark, base_dir, "current_cases", _latest_cases)


def merge_cases(table: SegmentedTable, raw: DataFrame, *more: DataFrame) -> None:
    """Upsert one or more batches, in order, into the `current_cases` table.

    Deduplicating a batch up front costs a shuffle, which is worthwhile only if it is the table's
    only batch. Multiple batches are deduplicated together anyway, on read or during compaction.
    """
    is_only_batch = not more and not table.additions()
    for batch_df in (raw, *more):
        cases_df = with_parsed_timestamp(clean(batch_df))
        require_columns(
            cases_df, [CASE_ID, INGESTED_AT_TEXT, *CASE_STATE], "merging cases"
        )
        incoming_df = cases_df.select(
            CASE_ID, *CASE_STATE, INGESTED_AT_TS, col(INGESTED_AT_TS).alias(FIRST_SEEN)
        )
        table.add(
            _latest_cases(incoming_df) if is_only_batch else incoming_df,
            folded=is_only_batch,
        )


def merge_agencies(raw: DataFrame, refined_dir: str, fact_df: DataFrame) -> DataFrame:
    """Insert new agencies from `raw` into the stored agency dimension, preserving existing keys.

    Returns every member with an `is_new` flag and its `incoming_rows` count.
    """
    existing_df = read_table(raw.sparkSession, refined_dir, DIM_AGENCY.table)
    incoming = count_cleaned_variants(raw, AGENCY).groupBy(AGENCY)
    incoming = checkpoint_eagerly(incoming.agg(F.sum("cases").alias("incoming_rows")))
    max_fact_keys = largest_keys(fact_df, [DIM_AGENCY])
    merged_df = add_members(
        incoming, {DIM_AGENCY: existing_df}, max_fact_keys, refined_dir
    )[DIM_AGENCY]
    is_new = col(DIM_AGENCY.key) > existing_df.agg(F.max(DIM_AGENCY.key)).scalar()
    return merged_df.join(incoming, AGENCY, "left").select(
        *merged_df.columns,
        coalesce(is_new, lit(True)).alias("is_new"),
        coalesce("incoming_rows", lit(0)).alias("incoming_rows"),
    )


def initialize_summary(table: MergeTable, star: StarSchema) -> None:
    """Initialize the monthly case summary by type and agency from a star schema."""
    _add_to_summary(table, star.counts_by_key(INGESTED_AT_TS, TYPE, AGENCY), "star")


def merge_into_summary(table: MergeTable, raw: DataFrame, batch_id: int | str) -> None:
    """Add a batch's case counts to the monthly summary. Idempotent per `batch_id`.

    Each row stores its total `cases`, the `last_batch` to update it, and that batch's increment as
    `last_added`.
    """
    _add_to_summary(
        table, count_cleaned_variants(raw, INGESTED_AT_TEXT, TYPE, AGENCY), batch_id
    )


def summary_changes(summary_df: DataFrame, batch_id: int | str) -> DataFrame:
    """Return the latest batch's merge action and count change for each monthly summary row."""
    added_count = when(col("last_batch") == str(batch_id), col("last_added")).otherwise(
        0
    )
    previous_count = col("cases") - added_count
    action = (
        when(previous_count == 0, "inserted")
        .when(added_count == 0, "kept")
        .otherwise("updated")
    )
    return summary_df.select(
        *SUMMARY_KEY,
        previous_count.alias("old_cases"),
        added_count.alias("new_cases"),
        "cases",
        action.alias("merge_action"),
    )


def _latest_loads(rows: DataFrame) -> DataFrame:
    """Find each file's latest loads in a small per-load aggregate, then join back to filter rows."""
    loads_df = materialize_to_parquet(
        with_parsed_timestamp(
            rows.groupBy(*LOAD_KEY).agg(F.max(MERGE_NO).alias("_last_merge"))
        )
    )
    max_ts_df = loads_df.groupBy(SOURCE_FILE).agg(F.max(INGESTED_AT_TS).alias("latest"))
    latest_df = lookup_join(loads_df, max_ts_df, [SOURCE_FILE]).where(
        col(INGESTED_AT_TS).eqNullSafe(col("latest"))
    )
    return (
        lookup_join(rows, latest_df.select(*LOAD_KEY, "_last_merge"), LOAD_KEY)
        .where(col(MERGE_NO) == col("_last_merge"))
        .drop("_last_merge")
    )


def _latest_cases(cases: DataFrame) -> DataFrame:
    return (
        cases.groupBy(CASE_ID)
        .agg(
            F.max(struct(INGESTED_AT_TS, *CASE_STATE)).alias("latest"),
            F.min(FIRST_SEEN).alias(FIRST_SEEN),
        )
        .select(
            CASE_ID,
            *(f"latest.{name}" for name in (*CASE_STATE, INGESTED_AT_TS)),
            FIRST_SEEN,
        )
    )


def _add_to_summary(
    table: MergeTable, counts_df: DataFrame, batch_id: int | str
) -> None:
    def merge_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        is_incoming = col("last_batch") == str(batch_id)
        last_batch_aggs = (
            max_by(name, is_incoming).alias(name)
            for name in ("last_batch", "last_added")
        )
        grouped = existing_df.unionByName(incoming_df).groupBy(*SUMMARY_KEY)
        return grouped.agg(F.sum("cases").alias("cases"), *last_batch_aggs)

    by_month = counts_df.withColumn(
        "month_start", utc_month(col(INGESTED_AT_TS))
    ).groupBy(*SUMMARY_KEY)
    incoming_df = by_month.agg(
        F.sum("cases").alias("cases"),
        lit(str(batch_id)).alias("last_batch"),
        F.sum("cases").alias("last_added"),
    )
    table.merge(
        checkpoint_eagerly(incoming_df), ["month_start"], merge_counts, batch_id
    )
