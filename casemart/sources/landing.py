"""Expose the CSV files in a landing directory as a table of uploads.

Each upload has an `upload_id`, a `bucket`, an `object_key` (its relative path) and an
`uploaded_at`. Files are identified by path, size and modification time, so an overwritten file is a
new upload. A directory restored from an upload archive must support multiple uploads per key, so
all four fields are encoded in each file name. These names are only parsed in restored directories.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    regexp_extract,
    replace,
    substr,
    timestamp_micros,
    unix_micros,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from casemart.functions.csv_text import CSV_SUFFIX, is_csv_name
from casemart.functions.text import file_basename
from casemart.operators.sizing import estimated_bytes, repartition_if_small
from casemart.sources import files
from casemart.sources.folders import list_files
from casemart.workspace import new_scratch_path

# A file is split across tasks if it exceeds the total input size per core. Files below the first
# threshold are not worth the overhead of splitting; files above the second are always split.
MIN_SPLIT_THRESHOLD_BYTES = 8 << 20
DEFAULT_WHOLE_FILE_BYTES = 64 << 20
WHOLE_FILE_SETTING = "spark.casemart.wholeFileBytes"

_ARCHIVED_NAME_PATTERN = r"/upload~(-?\d+)~(-?\d+)~([^/~]*)~([^/]*)\z"
_ARCHIVE_BYTES_PER_FOLDER = 64 << 20

# Archived names that are too long for the file system are split across nested directories.
_MAX_NAME_LENGTH = 200
_NAME_CONTINUATION_MARKER = "/+"


@dataclass(frozen=True)
class Landing:
    """A landing directory or a single file. Only `restore_landing` sets `restored`."""

    spark: SparkSession
    path: str
    restored: bool = False

    def uploads(self) -> DataFrame:
        """Recursively list `.csv` files as uploads, including their `path` and `length`."""
        root = files.qualify_path(self.spark, self.path)
        metadata_columns = (
            _archive_metadata_columns()
            if self.restored
            else _file_metadata_columns(root)
        )
        aliased_columns = (
            column.alias(name) for name, column in metadata_columns.items()
        )
        return list_files(self.spark, root, CSV_SUFFIX).select(*aliased_columns, "*")


def resolve_landing(spark: SparkSession, landing: Landing | str) -> Landing:
    """Return `landing` as a `Landing`, wrapping it if it is a path."""
    return landing if isinstance(landing, Landing) else Landing(spark, landing)


def restore_landing(archive_df: DataFrame, path: str) -> Landing:
    """Write each archived upload to a file so that it can be replayed through the landing jobs."""
    spark = archive_df.sparkSession
    files.write_text(spark, files.child(path, "_restored"), [])
    num_folders = 1 + min(
        estimated_bytes(archive_df) // _ARCHIVE_BYTES_PER_FOLDER, 9999
    )
    subfolder = pmod(xxhash64("upload_id"), lit(num_folders))
    prefix_columns = ("upload_id", unix_micros("uploaded_at"), url_encode("bucket"))
    targets_df = archive_df.select(
        format_string("%s/%d", lit(files.qualify_path(spark, path)), subfolder).alias(
            "folder"
        ),
        format_string("upload~%d~%d~%s~", *prefix_columns).alias("tag"),
        "object_key",
        "content",
    )
    targets_df.mapInArrow(_write_uploads, "written int").write.format("noop").mode(
        "append"
    ).save()
    return Landing(spark, path, restored=True)


def split_by_size(uploads_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return uploads small enough for one task, and the `path` and `length` of the rest, if any.

    An archive table stores each upload as a single `content` value, which is not splittable, so
    large archived uploads are first staged as files in the workspace.
    """
    spark = uploads_df.sparkSession
    is_file_listing = "content" not in uploads_df.columns
    length = col("length") if is_file_listing else F.length("content")
    size = when(is_csv_name(col("object_key")), length).otherwise(0)
    total_bytes, max_bytes = (
        value or 0 for value in uploads_df.agg(F.sum(size), F.max(size)).first()
    )
    threshold = _get_split_threshold(spark, total_bytes)
    if max_bytes <= threshold:
        return uploads_df if is_file_listing else repartition_if_small(uploads_df), None
    small_df = uploads_df.where(size <= threshold)
    large_df = uploads_df.where(size > threshold)
    if is_file_listing:
        return small_df, large_df
    return (
        repartition_if_small(small_df),
        restore_landing(large_df, new_scratch_path(spark, "large-uploads")).uploads(),
    )


def _write_uploads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve_folder = cache(files.open_in_task)
    for batch in batches:
        for folder, prefix, key, content in zip(*batch.columns):
            fs, base_path = resolve_folder(folder.as_py())
            name = prefix.as_py() + quote(key.as_py(), safe="")
            end_offsets = reversed(range(len(name), 0, -_MAX_NAME_LENGTH))
            name = _NAME_CONTINUATION_MARKER.join(
                name[max(end - _MAX_NAME_LENGTH, 0) : end] for end in end_offsets
            )
            parent = f"{base_path}/{name}".rpartition("/")[0]
            # Write to a temporary path and rename so that watchers never see a partial file.
            temp_path = f"{parent}/{uuid.uuid4().hex}.part"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            fs.move(temp_path, f"{base_path}/{name}")
        yield pa.record_batch({"written": pa.array([len(batch)], pa.int32())})


def _get_split_threshold(spark: SparkSession, total_bytes: int) -> int:
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    max_threshold = int(
        spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
    )
    return min(max(bytes_per_core, MIN_SPLIT_THRESHOLD_BYTES), max_threshold)


def _file_metadata_columns(root: str) -> dict[str, Column]:
    path = col("path")
    relative_path = substr(path, lit(len(files.child(root, "")) + 1))
    return {
        "upload_id": xxhash64("path", "modified", "length"),
        "bucket": lit(root),
        "object_key": when(path == root, file_basename(path)).otherwise(relative_path),
        "uploaded_at": col("modified"),
    }


def _archive_metadata_columns() -> dict[str, Column]:
    name = replace(col("path"), lit(_NAME_CONTINUATION_MARKER))
    fields = (
        regexp_extract(name, _ARCHIVED_NAME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    upload_id, micros, bucket, key = fields
    return {
        "upload_id": upload_id.cast("bigint"),
        "bucket": url_decode(bucket),
        "object_key": url_decode(key),
        "uploaded_at": timestamp_micros(micros.cast("bigint")),
    }
