"""Helpers for small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterable
from contextlib import suppress
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_WRITE_BUFFER_BYTES = 1 << 20


def child(folder: str, name: str) -> str:
    """Join `folder` and `name` into a path."""
    return f"{folder.rstrip('/')}/{name}"


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def open_in_task(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and path for tasks, which have no Spark session."""
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", qualified_path), safe="/:@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, *, folders: bool) -> list[str]:
    """Return sorted subdirectory names if `folders`, else file names, excluding hidden entries."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        entry for entry in fs.listStatus(hadoop_path) if entry.isDirectory() == folders
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether a table directory contains Hive-style `column=value` partitions."""
    fs, pattern = _get_filesystem_and_path(spark, child(literal_pattern(folder), "*=*"))
    return len(fs.globStatus(pattern)) > 0


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Create or overwrite a UTF-8 file, using buffered writes to bound memory usage."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        buffer = bytearray()
        for chunk in chunks:
            buffer += chunk.encode()
            if len(buffer) >= _WRITE_BUFFER_BYTES:
                stream.write(buffer)
                buffer = bytearray()
        stream.write(buffer)
    finally:
        stream.close()


def read_latest_state(spark: SparkSession, path: str) -> dict:
    """Return the latest valid state saved by `write_state`, or an empty dict if there is none."""
    states = [{}]
    for slot in (0, 1):
        with suppress(json.JSONDecodeError):
            states.append(json.loads(read_text(spark, f"{path}.{slot}.json") or ""))
    return max(states, key=lambda state: state.get("version", 0))


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    """Write the next state version, alternating between two files to tolerate partial writes."""
    version = state.get("version", 0) + 1
    write_text(
        spark, f"{path}.{version % 2}.json", [json.dumps(state | {"version": version})]
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
