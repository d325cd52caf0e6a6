"""Row numbers, ranks and running totals that avoid sending a whole table or group to one task.

A window function needs all rows of its group in one task. Instead, rows are range-partitioned,
processed independently, and combined using one summary row per partition. The partitions are
checkpointed because Spark samples the range boundaries, which could change on recomputation.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from casemart.workspace import checkpoint_eagerly

SortOrder = Sequence[Column | str]


def top_rows(
    rows: DataFrame, order: SortOrder, limit: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows, overall or per group, with a 1-based `position`.

    Spark applies the limit within each task before the shuffle, so large groups cost no more.
    """
    if not within:
        return number_few_rows(rows.orderBy(*order).limit(limit), order, "position")
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= limit)


def number_few_rows(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Lazily number rows 1..N in a single task. Use only for small DataFrames."""
    sorted_df = rows.coalesce(1).sortWithinPartitions(*order)
    return sorted_df.withColumn(name, (_index_in_partition() + 1).cast("int"))


def number_rows(
    rows: DataFrame, order: SortOrder, name: str, *, restart_on: str | None = None
) -> DataFrame:
    """Add consecutive bigint row numbers 1..N to a DataFrame of any size. `order` must have no ties.

    Numbering restarts for each value of `restart_on`, which must be a low-cardinality column.
    """
    group_cols = [restart_on] if restart_on else []
    partitioned_df = range_slices(rows, [*group_cols, *order])
    partition_counts = partitioned_df.groupBy("_slice", *group_cols).count().collect()

    def compute_offsets(column: str) -> dict:
        """Map each value of a column that follows the sort order to the number of preceding rows."""
        totals = Counter()
        for row in partition_counts:
            totals[row[column]] += row["count"]
        values = sorted(totals)
        return dict(
            zip(values, accumulate((totals[value] for value in values), initial=0))
        )

    offset_by_partition = compute_offsets("_slice")
    offsets = [
        offset_by_partition.get(n)
        for n in range(max(offset_by_partition, default=0) + 1)
    ]
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_slice")]
    row_number = offset + col("_index") + 1
    if restart_on:
        for group, group_offset in compute_offsets(restart_on).items():
            row_number -= when(col(restart_on) == group, group_offset).otherwise(0)
    return partitioned_df.select(*rows.columns, row_number.alias(name))


def rank_by_count(
    rows: DataFrame, count_col: str, name: str, within: Sequence[str]
) -> DataFrame:
    """Add each row's SQL RANK in its group by descending count. Counts and group keys must be non-null.

    Only distinct counts are ranked. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    window = Window.partitionBy(*within).orderBy(desc(count_col))
    tie_count = count("*")
    rank = (F.sum(tie_count).over(window) - tie_count + 1).cast("int")
    ranks = rows.groupBy(*within, count_col).agg(rank.alias(name))
    return rows.join(ranks, [*within, count_col]).select(*rows.columns, name)


def with_running_totals(
    rows: DataFrame,
    order: SortOrder,
    totals: Mapping[str, Column],
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each expression in `totals`."""
    sums = {name: (F.sum, amount) for name, amount in totals.items()}
    return with_running_aggregates(rows, order, sums, within=within)


def with_running_aggregates(
    rows: DataFrame,
    order: SortOrder,
    aggregates: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running aggregate per group for each named (`F.sum`, `F.min` or `F.max`, value) pair."""
    partitioned_df = range_slices(rows, [*within, *order]).withColumn(
        "_group", struct(lit(0), *within)
    )
    preceding_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_exprs = (
        agg_fn(name).over(preceding_window).alias(name)
        for name, (agg_fn, _) in aggregates.items()
    )
    # Only a partition's first group can start in an earlier one, so this has at most one row per partition.
    prefix_aggregates = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumn("_continues", count("*").over(preceding_window) > 0)
        .withColumn("_carry", struct(*prefix_exprs))
        .where("_continues")
        .select("_group", "_slice", "_carry")
    )
    running_window = Window.partitionBy("_slice", *within).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merge_fns = {
        F.sum: lambda local_sum, prefix_sum: local_sum + coalesce(prefix_sum, lit(0)),
        F.min: least,
        F.max: greatest,
    }
    running_exprs = (
        merge_fns[agg_fn](
            agg_fn(value).over(running_window), col(f"_carry.{name}")
        ).alias(name)
        for name, (agg_fn, value) in aggregates.items()
    )
    joined_df = partitioned_df.join(
        broadcast(prefix_aggregates), ["_group", "_slice"], "left"
    )
    return joined_df.select(*rows.columns, *running_exprs)


def range_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition, sort and checkpoint rows, adding the partition ID `_slice` and 0-based local `_index`."""
    partitioned_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {"_slice": spark_partition_id(), "_index": _index_in_partition()}
    return checkpoint_eagerly(partitioned_df.withColumns(position_columns))


def _index_in_partition() -> Column:
    # The lower 33 bits of the generated ID hold the row's index within its partition.
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
