"""Distributed recursive file listing and reading using Arrow file systems.

Spark's built-in file sources skip empty files and names starting with `_` or `.`. That works for
Spark's own output, but not for directories that receive external uploads.
"""

import os
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructField, StructType

from casemart.sources import files
from casemart.workspace import checkpoint_eagerly, materialize_to_parquet

# Maximum entries listed on the driver without a Spark job. Executors list the rest breadth-first.
MAX_DRIVER_LISTING_ENTRIES = 2000

_LISTING_SCHEMA = "path string, length bigint, modified timestamp_ltz, folder string"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 8 << 20
_FILE_OPEN_COST_BYTES = 8 << 10
_PARALLEL_READS = 8


class ChangedFileError(OSError):
    """Raised when a file was modified or deleted after it was listed."""


def list_files(
    spark: SparkSession,
    root: str,
    suffix: str,
    listed_directly: int = MAX_DRIVER_LISTING_ENTRIES,
) -> DataFrame:
    """Return a snapshot of the `path`, `length` and `modified` time of files ending in `suffix`.

    `root` is a directory or a single file with any suffix. Partitions are sized for `with_content`.
    """
    root = files.qualify_path(spark, root)
    system, base_path = files.open_in_task(root)
    root_info = system.get_file_info(base_path)
    if root_info.type == FileType.NotFound:
        raise FileNotFoundError(f"{root} does not exist")

    def to_record_batch(infos: Iterable[FileInfo]) -> pa.RecordBatch:
        infos = [
            i
            for i in infos
            if not i.is_file or i.path.endswith(suffix) or i.path == base_path
        ]
        return pa.record_batch(
            {
                "path": pa.array(
                    [root + info.path[len(base_path) :] for info in infos], pa.string()
                ),
                "length": pa.array([info.size for info in infos], pa.int64()),
                "modified": pa.array(
                    map(_get_mtime_micros, infos), pa.timestamp("us", "UTC")
                ),
                "folder": pa.array(
                    [None if i.is_file else i.path for i in infos], pa.string()
                ),
            }
        )

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fs, _ = files.open_in_task(root)
        parents = (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        )
        entries = (
            info for folder in parents for info in _iter_entries(task_fs, folder)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield to_record_batch(chunk)

    infos, folders = (
        ([root_info], [])
        if root_info.is_file
        else _list_on_driver(system, base_path, listed_directly)
    )
    listing_df = spark.createDataFrame(
        pa.table(to_record_batch(infos).drop_columns("folder"))
    )
    if folders:
        pending_df = spark.createDataFrame(pa.table({"folder": folders}))
        while num_folders := pending_df.count():
            num_tasks = min(num_folders, spark.sparkContext.defaultParallelism)
            level_df = materialize_to_parquet(
                pending_df.repartition(num_tasks).mapInArrow(
                    list_level, _LISTING_SCHEMA
                )
            )
            listing_df = listing_df.union(
                level_df.where(col("folder").isNull()).drop("folder")
            )
            pending_df = level_df.select("folder").dropna()
        return repartition_by_file_size(listing_df)
    cost_bytes = sum(info.size + _FILE_OPEN_COST_BYTES for info in infos)
    fits_default_parallelism = (
        cost_bytes <= spark.sparkContext.defaultParallelism * _BYTES_PER_TASK
    )
    return (
        listing_df if fits_default_parallelism else repartition_by_file_size(listing_df)
    )


def repartition_by_file_size(listing_df: DataFrame) -> DataFrame:
    """Repartition by total file size, which Spark cannot infer from the size of the listing."""
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    cost_bytes = (
        listing_df.agg(F.sum(col("length") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    return checkpoint_eagerly(
        listing_df.repartition(max(parallelism, cost_bytes // _BYTES_PER_TASK), "path")
    )


def with_content(listing_df: DataFrame) -> DataFrame:
    """Add each file's `content`, failing if a file was modified or deleted after listing."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_folder = lru_cache(files.open_in_task)

        def read_file(path: str, length: int, micros: int) -> bytes:
            folder, _, name = path.rpartition("/")
            system, base_path = resolve_folder(folder)
            with open_unchanged(
                system, f"{base_path}/{name}", length, micros
            ) as stream:
                return stream.read(length)

        with ThreadPoolExecutor(_PARALLEL_READS) as pool:
            for chunk in (
                part for batch in batches for part in _split_batch_by_bytes(batch)
            ):
                columns = (
                    chunk["path"],
                    chunk["length"],
                    chunk["modified"].cast(pa.int64()),
                )
                # Threads only help with remote storage, where they hide I/O latency.
                map_fn = (
                    map if chunk["path"][0].as_py().startswith("file:") else pool.map
                )
                contents = pa.array(
                    map_fn(read_file, *(c.to_pylist() for c in columns)), pa.binary()
                )
                yield chunk.append_column("content", contents)

    schema = StructType([*listing_df.schema, StructField("content", BinaryType())])
    return listing_df.mapInArrow(read_batches, schema)


@contextmanager
def open_unchanged(
    system: FileSystem, path: str, length: int, micros: int
) -> Iterator[pa.NativeFile]:
    """Open a file and verify on exit that its size and modification time match the listing."""
    try:
        with system.open_input_file(path) as stream:
            yield stream
    finally:
        current_info = system.get_file_info(path)
        if (current_info.size, _get_mtime_micros(current_info)) != (length, micros):
            raise ChangedFileError(f"{path} changed while it was being loaded")


def _list_on_driver(
    system: FileSystem, base_path: str, max_entries: int
) -> tuple[list[FileInfo], list[str]]:
    """List up to `max_entries` entries breadth-first; return the files and unvisited directories.

    Arrow cannot partially list a remote directory, so remote listing is left to the executors.
    """
    infos, folders = [], deque([base_path])
    while folders and isinstance(system, LocalFileSystem):
        entries = list(islice(_iter_entries(system, folders[0]), max_entries + 1))
        if len(entries) > max_entries:
            break
        folders.popleft()
        infos += (info for info in entries if info.is_file)
        folders += (info.path for info in entries if not info.is_file)
        max_entries -= len(entries)
    return infos, list(folders)


def _iter_entries(system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Iterate over a directory's direct children, if it exists. Local listing is lazy."""
    if isinstance(system, LocalFileSystem):
        entries = map(system.get_file_info, _iter_local_paths(folder))
    else:
        entries = system.get_file_info(FileSelector(folder, allow_not_found=True))
    return (
        info for info in entries if info.type in (FileType.File, FileType.Directory)
    )


def _iter_local_paths(folder: str) -> Iterator[str]:
    try:
        entries = os.scandir(folder)
    except FileNotFoundError:
        return
    with entries:
        yield from (entry.path for entry in entries)


def _get_mtime_micros(info: FileInfo) -> int | None:
    return None if info.mtime_ns is None else info.mtime_ns // 1000


def _split_batch_by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = chunk_bytes = 0
    for end, length in enumerate(batch["length"].to_pylist(), 1):
        chunk_bytes += length
        if chunk_bytes >= _BYTES_PER_BATCH or end == len(batch):
            yield batch[start:end]
            start, chunk_bytes = end, 0
