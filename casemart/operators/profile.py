"""Data profiling for any table: row counts, missing values and value frequencies."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    from_json,
    inline,
    isnan,
    lit,
    octet_length,
    sha2,
    try_divide,
    when,
)

from casemart.functions.text import is_blank
from casemart.operators.reshape import stack, sum_if, union_all, with_zero_weight_row
from casemart.schema import quoted_column


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, name and data type, with the table's row count."""
    return df.agg(count("*").alias("row_count")).select(
        _explode_column_metadata(df), "row_count"
    )


def missing_counts(df: DataFrame) -> list[Column]:
    """Return one aggregate per column that counts nulls and NaNs. Blank strings are not counted."""

    def is_missing(value: Column, dtype: str) -> Column:
        return (
            value.isNull() | isnan(value)
            if dtype in ("float", "double")
            else value.isNull()
        )

    return [
        count_if(is_missing(quoted_column(name), dtype)) for name, dtype in df.dtypes
    ]


def null_counts(df: DataFrame) -> DataFrame:
    """Return the `describe_columns` output plus each column's count of `nulls`, in a single scan."""
    nulls = array(*missing_counts(df))
    totals = df.agg(count("*").alias("row_count"), nulls.alias("nulls"))
    column_stats = totals.select(_explode_column_metadata(df), "row_count", "nulls")
    return column_stats.withColumn("nulls", element_at("nulls", col("position")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the `cases` for each distinct value of a column, including null."""
    return df.groupBy(column).agg(count("*").alias("cases"))


def text_profile(df: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, and lengths in code points, for each string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    text, length = col("text"), col("length")
    # Shuffle long strings as SHA-256 digests. Unhashed strings are too short to collide with a digest.
    value_key = when(octet_length(text) < 64, text).otherwise(sha2(text, 256))
    unpivot_expr = stack(
        {"column_name": name, "text": quoted_column(name)} for name in string_cols
    )
    mean_length = try_divide(F.sum(length * col("cases")), sum_if(length.isNotNull()))
    return (
        with_zero_weight_row(df.withColumn("_weight", lit(1)), "_weight")
        .select(unpivot_expr, "_weight")
        .groupBy(
            "column_name",
            value_key.alias("identity"),
            F.length(text).alias("length"),
            is_blank(text).alias("blank"),
        )
        .agg(F.sum("_weight").alias("cases"))
        .groupBy("column_name")
        .agg(
            sum_if(length.isNull()).alias("null_rows"),
            sum_if(col("blank")).alias("blank_rows"),
            count("identity").alias("distinct_values"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            mean_length.alias("mean_length"),
        )
    )


def _explode_column_metadata(df: DataFrame) -> Column:
    # A single JSON literal keeps the query plan small regardless of the number of columns.
    columns = [
        {"position": position, "column_name": name, "data_type": dtype}
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    schema = "array<struct<position: int, column_name: string, data_type: string>>"
    return inline(from_json(lit(json.dumps(columns)), schema))
