"""DataFrame helpers shared across reports."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column emitting `rows` per input row. Values are columns or literals."""
    return inline(
        array(*(struct(*(lit(row[name]).alias(name) for name in row)) for row in rows))
    )


def sum_if(condition: Column, value_column: str = "cases") -> Column:
    """Sum `value_column` over a group's rows that match `condition`; return 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_column))), lit(0))


def with_zero_weight_row(df: DataFrame, weight_column: str = "cases") -> DataFrame:
    """Append a row of nulls with zero weight, so that totals appear even for an empty input."""
    placeholder_df = df.sparkSession.sql(f"SELECT 0 AS {weight_column}")
    return df.unionByName(placeholder_df, allowMissingColumns=True)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, blocking predicate pushdown from downstream filters.

    When Spark pushes a filter down, it inlines the expressions the filter references, which
    repeats expensive computations. Filters on a generator's output are never pushed through it.
    """
    return df.select(inline(array(struct("*"))))
