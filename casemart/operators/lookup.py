"""Many-to-one left joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    spark_partition_id,
    struct,
    when,
)

from casemart.operators.sizing import is_file_scan, is_small
from casemart.workspace import materialize_to_parquet

# No key outside the 1,000 most frequent can account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must be unique on `join_keys`.

    Null or unmatched keys produce nulls. The lookup table is broadcast if it is small enough.
    """
    return lookup_join_all(df, [(lookup_df, join_keys)])


def lookup_join_all(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Apply `lookup_join` for each (lookup table, join keys) pair."""
    result = df
    for lookup_df, join_keys in lookups:
        columns = [
            *result.columns,
            *(name for name in lookup_df.columns if name not in join_keys),
        ]
        # A derived table inherits its input's size estimate, so materialize it to get its actual size.
        if not is_small(lookup_df) and not is_file_scan(lookup_df):
            lookup_df = materialize_to_parquet(lookup_df)
        if is_small(lookup_df):
            result = result.join(broadcast(lookup_df), list(join_keys), "left")
        else:
            hot_keys = (
                df.groupBy(*join_keys)
                .count()
                .orderBy(desc("count"), *join_keys)
                .limit(MAX_HOT_KEYS)
            )
            result = _skew_aware_join(result, lookup_df, hot_keys.select(*join_keys))
        result = result.select(*columns)
    return result


def _skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Broadcast only the lookup rows for hot keys, and use a shuffle join for the rest.

    Rows that do not need the shuffle join (hot or null keys) are salted by input partition ID.
    This salt matches no lookup row and distributes them evenly.
    """
    join_keys = hot_keys.columns
    lookup_values = struct(
        *(name for name in lookup_df.columns if name not in join_keys)
    )
    has_null_key = reduce(or_, (col(name).isNull() for name in join_keys))
    hot_lookup = hot_keys.join(
        lookup_df.join(broadcast(hot_keys), join_keys, "left_semi"), join_keys, "left"
    )
    is_resolved = col("_hot").isNotNull() | has_null_key
    cold_lookup = lookup_df.select(
        *join_keys,
        lookup_values.alias("_cold"),
        when(has_null_key, -1).otherwise(0).alias("_salt")
    )
    return (
        df.join(
            broadcast(hot_lookup.select(*join_keys, lookup_values.alias("_hot"))),
            join_keys,
            "left",
        )
        .withColumn("_salt", when(is_resolved, spark_partition_id() + 1).otherwise(0))
        .join(cold_lookup, [*join_keys, "_salt"], "left")
        .withColumn("_found", coalesce("_hot", "_cold"))
        .select(*df.columns, "_found.*")
    )
