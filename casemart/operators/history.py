"""Entity history: adjacent timestamps and slowly changing dimension (SCD Type 2) versions.

Timelines are range-partitioned, so an entity with a very long history is spread across tasks
instead of causing skew. Only a partition's first and last entities can span other partitions, so
the boundary data is at most two rows per partition and can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from casemart.operators.lookup import MAX_HOT_KEYS
from casemart.operators.ordering import range_slices
from casemart.workspace import checkpoint_eagerly

# Entities with at most this many observations are not worth splitting across tasks.
LONG_TIMELINE_THRESHOLD = 1000


def with_adjacent_timestamps(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add `previous_at` and `next_at`, the entity's previous and next distinct timestamps."""
    partitioned_df = range_slices(df, [key, time_col])
    entity_window = Window.partitionBy(key).orderBy("_slice")
    boundaries = (
        partitioned_df.groupBy("_slice", key)
        .agg(
            lag(F.max(time_col)).over(entity_window).alias("at_before"),
            lead(F.min(time_col)).over(entity_window).alias("at_after"),
        )
        .dropna("all", subset=["at_before", "at_after"])
    )
    preceding_window, following_window = (
        Window.partitionBy("_slice", key)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
        for order in (unix_micros(time_col).asc(), unix_micros(time_col).desc())
    )
    return partitioned_df.join(broadcast(boundaries), ["_slice", key], "left").select(
        *df.columns,
        coalesce(F.max(time_col).over(preceding_window), "at_before").alias(
            "previous_at"
        ),
        coalesce(F.min(time_col).over(following_window), "at_after").alias("next_at"),
    )


def build_scd2_versions(
    observations: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return one row per period of unchanged state, with `version_no`, `valid_from` and `valid_to`.

    Conflicts at the same timestamp resolve to the maximum state. The range-partitioned path takes
    three shuffles, so it is used only for hot keys; all other rows are shuffled once, by key.
    """
    hot_keys = broadcast(_find_hot_keys(observations, key))
    is_hot_key = xxhash64(key) == col("_key_hash")
    max_state = F.max(struct(*state_cols)).alias("state")

    cold_df = observations.join(hot_keys, is_hot_key, "left_anti").repartition(key)
    null_boundaries = dict.fromkeys(
        ("state_before", "versions_before", "next_start"), lit(None)
    )
    cold_timelines = (
        cold_df.groupBy(key, time_col).agg(max_state).withColumns(null_boundaries)
    )

    hot_df = observations.join(hot_keys, is_hot_key, "left_semi")
    partitioned_df = range_slices(
        hot_df.groupBy(key, time_col).agg(max_state), [key, time_col]
    )
    hot_timelines = partitioned_df.join(
        broadcast(_partition_boundaries(partitioned_df, key, time_col)),
        ["_slice", key],
        "left",
    )
    return _versions_per_partition(cold_timelines, key, time_col, [key]).unionByName(
        _versions_per_partition(hot_timelines, key, time_col, ["_slice", key])
    )


def _find_hot_keys(observations: DataFrame, key: str) -> DataFrame:
    """Return the `_key_hash` of up to `MAX_HOT_KEYS` long timelines, without shuffling every key.

    The sketch finds every key with over 0.1% of the rows. The result affects only an entity's
    execution path, never its versions, and is checkpointed so that both paths see the same keys.
    """
    # Hash keys because the sketch supports only some types. Null keys cannot match in the boundary join.
    top_keys = call_function(
        "approx_top_k", xxhash64(key), lit(MAX_HOT_KEYS), lit(5 * MAX_HOT_KEYS)
    )
    key_counts = (
        observations.dropna(subset=key)
        .agg(top_keys.alias("busiest"))
        .select(inline("busiest"))
    )
    hot_keys = key_counts.where(col("count") > LONG_TIMELINE_THRESHOLD)
    return checkpoint_eagerly(hot_keys.select(col("item").alias("_key_hash")))


def _versions_per_partition(
    timeline: DataFrame, key: str, time_col: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Build the versions that start in each partition, using the timeline's boundary columns."""
    window = Window.partitionBy(*partition_cols).orderBy(time_col)
    previous_state = coalesce(lag("state").over(window), "state_before")
    version_no = row_number().over(window) + coalesce("versions_before", lit(0))
    return (
        timeline.withColumn("starts", ~col("state").eqNullSafe(previous_state))
        .where("starts")
        .select(
            key,
            version_no.cast("int").alias("version_no"),
            "state.*",
            col(time_col).alias("valid_from"),
            coalesce(lead(time_col).over(window), "next_start").alias("valid_to"),
        )
    )


def _partition_boundaries(
    partitioned_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the prior state, prior version count and next start for each partition's first and last key."""
    boundary_keys = partitioned_df.groupBy("_slice").agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )
    boundary_keys = boundary_keys.select(
        "_slice", explode(array("first", "last")).alias(key)
    )
    state_changed = col("state") != lag("state").over(
        Window.partitionBy("_slice", key).orderBy(time_col)
    )
    partition_summaries = (
        partitioned_df.join(broadcast(boundary_keys), ["_slice", key], "left_semi")
        .withColumn("changed_at", when(state_changed, col(time_col)))
        .groupBy("_slice", key)
        .agg(
            F.min(time_col).alias("first_at"),
            min_by("state", time_col).alias("first_state"),
            max_by("state", time_col).alias("last_state"),
            F.min("changed_at").alias("first_change"),
            count("changed_at").alias("changes"),
        )
    )
    entity_window = Window.partitionBy(key).orderBy("_slice")
    preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.partitionBy(key).orderBy(desc("_slice"))
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_new_version = ~col("first_state").eqNullSafe(col("state_before"))
    first_start = when(starts_new_version, col("first_at")).otherwise(
        col("first_change")
    )
    return partition_summaries.withColumn(
        "state_before", lag("last_state").over(entity_window)
    ).select(
        "_slice",
        key,
        "state_before",
        F.sum(col("changes") + starts_new_version.cast("int"))
        .over(preceding_window)
        .alias("versions_before"),
        F.min(first_start).over(following_window).alias("next_start"),
    )
