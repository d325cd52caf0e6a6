"""Approximate distinct counts, frequent subjects and quantiles using bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from casemart.functions.instants import utc_date
from casemart.operators.cleaning import clean
from casemart.operators.reshape import stack
from casemart.operators.star import StarSchema
from casemart.schema import (
    AGENCY,
    CASE_ID,
    FREE_TEXT_COLUMNS,
    INGESTED_AT_TS,
    SUBJECT,
    TYPE,
)
from casemart.workspace import checkpoint_eagerly

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# Number of shards for merging per-partition frequent-item sketches, to avoid a single-task merge.
_SKETCH_SHARDS = 256


def kpis_by_type(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cases, agencies and subjects per type (null = all rows)."""
    metric_columns = {"cases": CASE_ID, "agencies": AGENCY, "subjects": SUBJECT}
    sketches = checkpoint_eagerly(
        clean(raw_df.select(TYPE, *metric_columns.values()))
        .groupBy(col(TYPE).alias("selected_type"))
        .agg(
            count("*").alias("rows"),
            *(
                _build_hll_sketch(metric_columns[name]).alias(name)
                for name in metric_columns
            ),
        )
    )
    agg_exprs = [
        coalesce(F.sum("rows"), lit(0)).alias("total_rows"),
        *(
            _estimate_union_cardinality(col(name)).alias(name)
            for name in metric_columns
        ),
    ]
    per_type = (
        sketches.dropna(subset="selected_type").groupBy("selected_type").agg(*agg_exprs)
    )
    return per_type.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def frequent_subjects(
    cases: DataFrame, min_support: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find subjects with a frequency of at least `min_support` among cases with a non-null subject.

    `max_error` determines the memory bound. No subject below `min_support - max_error` is returned,
    and each estimated count is within `max_error * total` of the true count.
    """
    # A sketch of k items overcounts by under 3.5/k of its rows, and misses no item above 4.5/k.
    max_items_tracked = math.ceil(9 / max_error)
    shards = checkpoint_eagerly(
        cases.dropna(subset=SUBJECT)
        .withColumn("shard", spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("shard")
        .agg(
            expr(
                f"approx_top_k({SUBJECT}, {max_items_tracked}, {max_items_tracked})"
            ).alias("items"),
            count("*").alias("rows"),
        )
    )
    return (
        shards.select(inline("items"))
        .groupBy(col("item").alias(SUBJECT))
        .agg(F.sum("count").alias("estimated_cases"))
        .withColumn("total", shards.agg(F.sum("rows")).scalar())
        .where(col("estimated_cases") >= (min_support - max_error / 2) * col("total"))
    )


def text_length_quantiles(raw_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the text count and p50, p90, p99 and max length per type and free-text column.

    Quantiles are approximate, with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = percentile_approx("length", list(quantiles.values()), accuracy)
    lengths = stack(
        {"column_name": name, "length": length(name)} for name in FREE_TEXT_COLUMNS
    )
    return (
        clean(raw_df)
        .select(TYPE, lengths)
        .dropna(subset="length")
        .groupBy(TYPE, "column_name")
        .agg(
            count("*").alias("texts"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(quantiles)),
            F.max("length").alias("max_length"),
        )
    )


def daily_subject_sketches(star: StarSchema) -> DataFrame:
    """Return the count of `cases` and a mergeable HLL sketch of `subjects` per `load_day`."""
    return (
        star.wide(INGESTED_AT_TS)
        .dropna(subset=INGESTED_AT_TS)
        .groupBy(utc_date(col(INGESTED_AT_TS)).alias("load_day"))
        .agg(count("*").alias("cases"), _build_hll_sketch(SUBJECT).alias("subjects"))
    )


def rolling_subjects(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct subjects per day and over a trailing window, using only daily sketches."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("load_day", "age").alias("load_day"))
        .agg(
            F.sum(when(is_current_day, col("cases"))).alias("cases"),
            F.sum(when(is_current_day, hll_sketch_estimate("subjects"))).alias(
                "subjects_day"
            ),
            _estimate_union_cardinality(col("subjects")).alias(
                f"subjects_{window_days}d"
            ),
        )
        .dropna(subset="cases")
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash first so empty strings are counted (the sketch skips them). Exclude nulls explicitly,
    # because xxhash64 returns a non-null hash for them.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )


def _estimate_union_cardinality(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
