"""Map CSV records to the raw layer schema using the header of each record's source file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
)

from casemart.functions.text import safety_label
from casemart.operators.cleaning import lineage_columns
from casemart.schema import (
    INGESTED_AT_TS,
    ISSUES_TO_LABEL_COLUMN,
    RAW_COLUMNS,
    SOURCE_COLUMNS,
    TRANSFORMED_AT,
    TYPE,
    quoted_column,
    unique_names,
)

_HEADER_NAME = "header_name"


def unknown_column_names(uploads_df: DataFrame) -> list[str]:
    """Return the distinct header names in the checked uploads that are not source columns."""
    names_df = uploads_df.select(explode(_unknown_in_header())).distinct()
    return sorted(row[0] for row in names_df.collect())


def with_source_columns(records_df: DataFrame) -> DataFrame:
    """Add the source columns to records. Absent fields and missing-value tokens are null."""
    return records_df.withColumns({name: _value(name) for name in SOURCE_COLUMNS})


def to_raw_rows(
    records_df: DataFrame, ingested_at: Column, *extra_columns: Column
) -> DataFrame:
    """Convert records to raw rows: source values, lineage, safety labels, then `extra_columns`.

    A label is null only if the file lacks the corresponding safety column.
    """
    labels = {
        label_column: when(
            array_contains("header", issues_column), safety_label(col(issues_column))
        )
        for issues_column, label_column in ISSUES_TO_LABEL_COLUMN.items()
    }
    derived_columns = {**lineage_columns(ingested_at, col("object_key")), **labels}
    return (
        with_source_columns(records_df)
        .withColumns(derived_columns)
        .select(*RAW_COLUMNS, *extra_columns)
    )


def unknown_columns(names: Sequence[str]) -> list[Column]:
    """Return `header_columns` for unknown names, avoiding collisions with the layers' columns."""
    return header_columns(names, (*RAW_COLUMNS, TRANSFORMED_AT, INGESTED_AT_TS), {})


def header_columns(
    names: Sequence[str], reserved_names: Sequence[str], column_types: Mapping[str, str]
) -> list[Column]:
    """Return a column for each header name, cast according to `column_types` (default: string).

    Columns are aliased with `unique_names` and keep the original header name in their metadata.
    """
    return [
        _value(name)
        .cast(column_types.get(name, "string"))
        .alias(alias, metadata={_HEADER_NAME: name})
        for name, alias in zip(names, unique_names(names, reserved_names))
    ]


def header_value_map(df: DataFrame, data_type: str = "string") -> Column:
    """Return a map of the `header_columns` of type `data_type`, keyed by original header name."""
    fields = [
        field
        for field in df.schema
        if _HEADER_NAME in field.metadata and field.dataType.simpleString() == data_type
    ]
    names = lit([field.metadata[_HEADER_NAME] for field in fields]).cast(
        "array<string>"
    )
    values = array(*(quoted_column(field.name) for field in fields)).cast(
        f"array<{data_type}>"
    )
    return map_from_arrays(names, values)


def unknown_fields() -> Column:
    """Return a record's `unknown_fields` as a single map, for tables without schema evolution."""
    names = _unknown_in_header()
    return map_from_arrays(names, transform(names, _value)).alias("unknown_fields")


def unknown_value_counts(layer_df: DataFrame) -> DataFrame:
    """Count a stored layer's `records` by unknown column (original name), value and case type."""
    return (
        layer_df.select(
            explode(header_value_map(layer_df)).alias("column_name", "column_value"),
            TYPE,
        )
        .dropna(subset="column_value")
        .groupBy("column_name", "column_value", TYPE)
        .agg(count("*").alias("records"))
    )


def _unknown_in_header() -> Column:
    return array_except("header", lit(list(SOURCE_COLUMNS)))


def _value(name: str | Column) -> Column:
    """Look up a value by header name, using the first occurrence of a duplicated name."""
    return get("values", (array_position("header", name) - 1).cast("int"))
