"""DataFrame and column helpers shared by the corpus operators. All run inside the JVM."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    concat_ws,
    from_json,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or mapping as a single plan literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame that executors can read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    records_col = collection_literal(records, f"array<{struct_type.simpleString()}>")
    return spark.range(1, numPartitions=1).select(inline(records_col))


def total(values: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array from left to right."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in log n passes, doubling the stride each pass."""
    passes = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    def apply_pass(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return aggregate(passes, values, apply_pass)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any with the same names.

    The struct is evaluated once per row: a later filter on a field does not inline its expression.
    """
    fields = inline(array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by taking the smallest key hashes.

    A pre-filter first reduces the input to about twice that many, regardless of partition count.
    """
    key_hash = shiftrightunsigned(xxhash64(lit("sample"), *key_cols), 1)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(key_hash <= fraction * 2.0**63)
        .orderBy(key_hash, *key_cols)
        .limit(max_rows)
    )


def row_key(*content_cols: str) -> Column:
    """Build a non-null join key whose content hash distinguishes rows that share a `doc_id`."""
    return concat_ws(":", col("doc_id"), F.hex(xxhash64(*content_cols)))
