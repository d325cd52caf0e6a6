"""Apply vectorized functions to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from casemart.llm.arrays import slice_by_weight

# Batch size limit, in bytes for text columns and in elements for list columns.
MAX_BATCH_SIZE = 1 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = MAX_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the size of `column` exceeds `max_size` by at most one value."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for row_slice in slice_by_weight(
            length_fn(values).fill_null(0).to_numpy(), max_size
        ):
            yield batch[row_slice]
        # Arrow pools freed memory and the Python worker outlives the task, so release it here.
        pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    fields_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    max_batch_size: int = MAX_BATCH_SIZE,
) -> DataFrame:
    """Append the columns `compute` derives from `input_col`, replacing any with the same names."""
    added_schema = StructType.fromDDL(fields_ddl)
    names = added_schema.names
    # Rename columns by position so that Arrow never sees unusual or duplicate names.
    renamed_df = df.select("*", input_col).toDF(
        *(f"_{i}" for i in range(len(df.columns))), "_input"
    )
    passthrough = {
        f"_{i}": name for i, name in enumerate(df.columns) if name.lower() not in names
    }
    input_df = renamed_df.select(*passthrough, "_input")

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "_input", max_batch_size):
            result = batch.drop_columns("_input")
            for name, values in zip(names, compute(batch["_input"])):
                result = result.append_column(name, values)
            yield result

    schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    return input_df.mapInArrow(append_columns, schema).toDF(
        *passthrough.values(), *names
    )
