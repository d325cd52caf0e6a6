"""Split large CSV files at record boundaries so they can be read in parallel.

Quoted fields may contain line breaks, so a task cannot find record boundaries from its own bytes
alone. However, a line-aligned block starts in one of only two states: inside or outside quotes.
Each task computes its block's end state for both cases, and a window over these small summaries
resolves the actual states. Only offsets are shuffled, never the text.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    is_valid_utf8,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from casemart.functions import csv_text
from casemart.sources import files
from casemart.sources.folders import open_unchanged

BLOCK_BYTES = 2 << 20


def record_ranges(
    uploads_df: DataFrame, block_bytes: int, tail_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split uploads with a `path` and `length` into record-aligned byte ranges (`start`, `stop`).

    Each range includes a file-level `is_utf8` flag. An unclosed quote turns the rest of the file
    into one unterminated value of arbitrary size that cannot be loaded, so reading stops
    `tail_bytes` past the block in which the quote opens.
    """
    block_starts = sequence(lit(0).cast("bigint"), col("length") - 1, lit(block_bytes))
    blocks_df = uploads_df.withColumn("start", explode(block_starts))
    blocks_df = read_ranges(blocks_df.withColumn("stop", col("start") + block_bytes))

    text = col("text")
    quoted_text = concat(lit('"'), col("text"))
    remaining_record_bytes = octet_length(csv_text.first_record(quoted_text))
    summaries_df = blocks_df.withColumn("text", range_text()).select(
        *uploads_df.columns,
        "offset",
        octet_length("content").alias("bytes"),
        is_valid_utf8(col("content").cast("string")).alias("is_utf8"),
        replace(text, lit('""')).contains('"').alias("has_lone_quote"),
        remaining_record_bytes.alias("rest_of_record"),
        csv_text.has_unclosed_quote(text).alias("opens"),
        csv_text.has_unclosed_quote(quoted_text).alias("stays_open"),
    )

    # A block preserves the quote state, toggles it or resets it to a fixed value. The state after
    # a block therefore follows from the last reset and the parity of the toggles since then.
    running_window = Window.partitionBy("upload_id").orderBy("offset")
    opens = col("opens")
    stays_open = col("stays_open")
    toggle_count = col("flips")
    last_reset = last(
        when(opens == stays_open, opens.cast("int") + toggle_count), True
    ).over(running_window)
    start = when(~col("starts_open"), col("offset")).when(
        col("rest_of_record") <= col("bytes"), col("offset") + col("rest_of_record")
    )
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_unquoted_text = ~col("starts_open") | col("has_lone_quote")
    last_unquoted_block_end = F.max(
        when(has_unquoted_text, col("offset") + col("bytes"))
    ).over(file_window)
    end = least(last_unquoted_block_end + tail_bytes, "length")
    return (
        summaries_df.where(col("bytes") > 0)
        .withColumn("flips", count_if(opens & ~stays_open).over(running_window))
        .withColumn("ends_open", (coalesce(last_reset, lit(0)) + toggle_count) % 2 == 1)
        .withColumn("starts_open", lag("ends_open", 1, False).over(running_window))
        .withColumns(
            {
                "start": start,
                "end": end,
                "is_utf8": bool_and("is_utf8").over(file_window),
            }
        )
        .where(col("start").isNotNull())
        .withColumn("stop", coalesce(lead("start").over(running_window), "end"))
        .select(*uploads_df.columns, "is_utf8", "start", "stop")
    )


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read the lines that begin in [`start`, `stop`), adding their `content` and byte `offset`."""
    added_fields = [
        StructField("offset", LongType()),
        StructField("content", BinaryType()),
    ]
    num_partitions = 2 * ranges_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = ranges_df.repartition(num_partitions, "upload_id", "start")
    return repartitioned_df.mapInArrow(
        _read_lines, StructType([*ranges_df.schema, *added_fields])
    )


def range_text() -> Column:
    """Decode the `content` from `read_ranges`, stripping any BOM at the start of the file."""
    text = col("content").cast("string")
    return when(col("offset") == 0, csv_text.strip_byte_order_mark(text)).otherwise(
        text
    )


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        filesystem, path = files.open_in_task(row["path"][0].as_py())
        length = row["length"][0].as_py()
        modified_micros = row["modified"][0].value
        with open_unchanged(filesystem, path, length, modified_micros) as stream:
            start, stop = (
                _line_start(stream, row[bound][0].as_py())
                for bound in ("start", "stop")
            )
            content = stream.read_at(max(stop - start, 0), start)
        row_with_offset = row.append_column("offset", pa.array([start], pa.int64()))
        yield row_with_offset.append_column("content", pa.array([content], pa.binary()))


def _line_start(stream: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after `offset`, or the file size if there is none."""
    while 0 < offset < stream.size():
        chunk = stream.read_at(1 << 16, offset - 1)
        if line_break := re.search(rb"[\r\n]", chunk):
            return offset + line_break.start()
        offset += len(chunk)
    return min(offset, stream.size())
