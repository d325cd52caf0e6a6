"""Read and write Parquet tables, stored as job-owned subdirectories of an output directory.

Snapshot files are stored in the table root. Each appended batch is written directly to its own
subdirectory and becomes visible once its commit marker is written.
"""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part, try_url_decode
from pyspark.sql.types import StructType

from casemart.operators.reshape import empty_dataframe
from casemart.sources import files

_COMMIT_MARKER_DIR = "_published"


def table_path(folder: str, name: str) -> str:
    """Return the table path, always a child of `folder` so that `folder` is never overwritten."""
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"{name!r} is not a table name")
    return files.child(folder, name)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. Passing `schema` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    path = table_path(folder, name)
    batch_paths = (
        files.child(path, batch) for batch in list_committed_batches(spark, path)
    )
    return reader.parquet(*map(files.literal_pattern, (path, *batch_paths)))


def read_append_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read an append table, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, table_path(folder, name)):
        return read_table(spark, folder, name, schema)
    return empty_dataframe(spark, schema)


def replace_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table and read it back. Nothing else in `folder` is modified."""
    if partition_by:
        # Rebalancing gives small partitions one file each and splits large ones over many tasks.
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(table_path(folder, name), "overwrite", list(partition_by) or None)
    return read_table(rows.sparkSession, folder, name, rows.schema)


def append_batch_idempotent(
    rows: DataFrame, folder: str, name: str, batch_id: int | str
) -> None:
    """Append a batch exactly once. Safe to retry after a failure at any point.

    The append is atomic: readers see all of the batch or none of it.
    """
    if not has_batch(rows.sparkSession, folder, name, batch_id):
        write_batch(rows, folder, name, batch_id)
        publish_batch(rows.sparkSession, folder, name, batch_id)


def write_batch(rows: DataFrame, folder: str, name: str, batch_id: int | str) -> None:
    """Stage a batch. It is not visible to readers until `publish_batch` commits it."""
    rows.write.parquet(
        files.child(table_path(folder, name), batch_name(batch_id)), "overwrite"
    )


def publish_batch(
    spark: SparkSession, folder: str, name: str, batch_id: int | str
) -> None:
    """Commit a fully written batch by creating its marker file."""
    files.write_text(spark, _commit_marker_path(folder, name, batch_id), [])


def has_batch(spark: SparkSession, folder: str, name: str, batch_id: int | str) -> bool:
    """Return whether the batch has been committed to the table."""
    return files.exists(spark, _commit_marker_path(folder, name, batch_id))


def list_committed_batches(spark: SparkSession, path: str) -> list[str]:
    """Return the subdirectory names of the committed batches in the table at `path`."""
    marker_dir = files.child(path, _COMMIT_MARKER_DIR)
    return (
        files.list_names(spark, marker_dir, folders=False)
        if files.exists(spark, marker_dir)
        else []
    )


def is_from_batch(batch_id: int | str) -> Column:
    """Return a predicate for rows appended under `batch_id`. Only valid on a direct table scan."""
    subfolder = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
    return try_url_decode(subfolder).eqNullSafe(batch_name(batch_id))


def batch_name(batch_id: int | str) -> str:
    """Return the name used for a batch's subdirectory and commit marker."""
    return f"batch-{quote(str(batch_id), safe='')}"


def _commit_marker_path(folder: str, name: str, batch_id: int | str) -> str:
    return files.child(
        table_path(folder, name), f"{_COMMIT_MARKER_DIR}/{batch_name(batch_id)}"
    )
