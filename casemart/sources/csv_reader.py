"""Read CSV files into one DataFrame using their header columns, bypassing the pipeline layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    inline,
    struct,
    transform,
    when,
)

from casemart.operators.raw_rows import header_columns
from casemart.operators.upload_checks import narrowest_type
from casemart.schema import SOURCE_COLUMNS
from casemart.sources.csv_uploads import (
    CheckedUploads,
    check_uploads,
    is_accepted,
    require_all,
)
from casemart.sources.landing import Landing

RECORD_KEY = ("upload_id", "record_no")

# Maps inferred types to Spark SQL types. Columns with no values default to string.
SPARK_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "double": "double",
    "string": "string",
}


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read a CSV file or directory via `uploads_to_dataframe`, raising if any file is rejected."""
    checked = check_uploads(Landing(spark, path).uploads(), remember=True)
    require_all(checked.uploads, is_accepted())
    return uploads_to_dataframe(checked, infer_types).drop(*RECORD_KEY)


def uploads_to_dataframe(checked: CheckedUploads, infer_types: bool) -> DataFrame:
    """Return one row per record with `upload_id`, `record_no` and the union of all header columns.

    Values are strings unless `infer_types` is set, in which case an extra pass finds the
    narrowest type that fits each column's values across all files.
    """
    header_names = {
        row[0] for row in checked.uploads.select(explode("header")).distinct().collect()
    }
    columns = [name for name in SOURCE_COLUMNS if name in header_names] + sorted(
        header_names - {*SOURCE_COLUMNS}
    )
    types = _infer_column_types(checked) if infer_types else {}
    return checked.records().select(
        *RECORD_KEY, *header_columns(columns, RECORD_KEY, types)
    )


def _infer_column_types(checked: CheckedUploads) -> dict[str, str]:
    name_value_pairs = transform(
        "header",
        lambda name, i: struct(
            name.alias("name"),
            when(array_position("header", name) == i + 1, get("values", i)).alias(
                "value"
            ),
        ),
    )
    cells_df = checked.records().select(inline(name_value_pairs)).dropna()
    inferred_types = (
        cells_df.groupBy("name").agg(narrowest_type(col("value"))).collect()
    )
    return {name: SPARK_TYPES[inferred_type] for name, inferred_type in inferred_types}
