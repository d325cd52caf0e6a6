"""Request/reply key lookups for every word position in a corpus, at a few shuffle bytes each.

Documents are hash-partitioned into chunks, and keys into the same number of buckets. That number
scales with the corpus size, so a single chunk or bucket always fits in a task. Each chunk
pre-aggregates its keys, which limits skew from hot keys, and packs them into one binary message
(a cell) per bucket. A bucket receives every request for its keys and replies to each cell. Only
the replies are joined back to the documents.

Cells hold fewer keys as the corpus grows, so with one row per cell the row overhead would exceed
the payload. Cells are therefore shuffled in bundles. Very large chunk counts use a two-stage
shuffle: each of n senders addresses its bundles to sqrt(n) receiver groups, and each relay
repartitions the cells that sqrt(n) senders have for one such group.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from casemart.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    get_bytes_and_offsets,
    mask_first_in_run,
)
from casemart.workspace import materialize_to_parquet

_MIN_CHUNK_BYTES = 128 << 10
_ROW_OVERHEAD_BYTES = 32
_ROUTING_COLUMNS = ("chunk", "bucket")
_SIZES = "_sizes"


@dataclass(frozen=True)
class ExchangeLayout:
    """Target chunk size and maximum chunk count for a direct shuffle. Neither affects results."""

    chunk_bytes: int = 8 << 20
    direct_chunks: int = 16_384


DEFAULT_LAYOUT = ExchangeLayout()


class ExchangeStep(NamedTuple):
    """A function that produces cells, and the names of their payload columns."""

    task: Callable[..., pa.Table]
    payloads: Sequence[str]


class Chunks:
    """Documents partitioned into `count` chunks, below the target size if needed to use all cores.

    Rows are partitioned by a hash of their ID and text. If duplicates of one row would overflow a
    chunk, a generated row ID is hashed instead. It is materialized so that task retries assign rows
    to the same chunks.
    """

    def __init__(self, docs: DataFrame, layout: ExchangeLayout) -> None:
        row_bytes = (
            coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_OVERHEAD_BYTES
        )
        row_hash = xxhash64("doc_id", "text")
        sizes_df = docs.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("size"), F.max(row_bytes).alias("one")
        )
        totals = sizes_df.agg(F.sum("size"), F.max(col("size") - col("one"))).first()
        total_bytes, max_duplicate_bytes = (value or 0 for value in totals)
        if max_duplicate_bytes > layout.chunk_bytes:
            docs = materialize_to_parquet(
                docs.withColumn("to", monotonically_increasing_id())
            )
            row_hash = xxhash64("to")
        cores = docs.sparkSession.sparkContext.defaultParallelism
        min_chunks = min(4 * cores, total_bytes // _MIN_CHUNK_BYTES)
        self.count = 1 + max(total_bytes // layout.chunk_bytes, min_chunks)
        self._group = math.isqrt(self.count) if self.count > layout.direct_chunks else 1
        self._rows = docs.withColumn("to", pmod(row_hash, lit(self.count)))

    def ask(
        self,
        request_step: ExchangeStep,
        reply_step: ExchangeStep,
        knowing: DataFrame | None = None,
    ) -> DataFrame:
        """Run one request/reply round and return the replies, keyed by chunk.

        `request_step` builds cells from each chunk's documents and any earlier replies passed as
        `knowing`. `reply_step` receives the cells of one bucket at a time.
        """
        requests = self._on_chunks(
            self._sending(request_step, "bucket"), knowing, _schema(request_step)
        )
        send_replies = self._sending(reply_step, "chunk")
        buckets = self._delivered(requests, "bucket").groupBy("to")
        replies = buckets.applyInArrow(
            lambda received: _release_unused_memory(
                send_replies(_unbundle_cells(received))
            ),
            _schema(reply_step),
        )
        return self._delivered(replies, "chunk")

    def read(
        self,
        replies: DataFrame,
        task: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `task` to each chunk's documents and replies, with replies sorted by bucket."""
        return self._on_chunks(task, replies, schema)

    def _on_chunks(
        self, task: Callable, replies: DataFrame | None, schema: str
    ) -> DataFrame:
        # Re-alias the columns so one plan can reuse the chunks; Spark shuffles them only once.
        chunks = self._rows.toDF(*self._rows.columns).groupBy("to")
        if replies is None:
            return chunks.applyInArrow(
                lambda docs: _release_unused_memory(task(docs)), schema
            )
        return chunks.cogroup(replies.groupBy("to")).applyInArrow(
            lambda docs, received: _release_unused_memory(
                task(docs, _unbundle_cells(received).sort_by("bucket"))
            ),
            schema,
        )

    def _sending(
        self, step: ExchangeStep, receiver_col: str
    ) -> Callable[..., pa.Table]:
        """Wrap a step's task to bundle its output cells for the first shuffle stage."""
        (sender_col,), group_size, num_chunks = (
            {*_ROUTING_COLUMNS} - {receiver_col},
            self._group,
            self.count,
        )

        def run_and_bundle(*tables: pa.Table) -> pa.Table:
            cells = step.task(*tables)
            receiver_ids = cells[receiver_col].to_numpy()
            relay_ids = (
                cells[sender_col].to_numpy() // group_size * num_chunks
                + receiver_ids // group_size
            )
            return _bundle_cells(cells, relay_ids if group_size > 1 else receiver_ids)

        return run_and_bundle

    def _delivered(self, bundles: DataFrame, receiver_col: str) -> DataFrame:
        def relay_bundles(received: pa.Table) -> pa.Table:
            cells = _unbundle_cells(received)
            return _release_unused_memory(
                _bundle_cells(cells, cells[receiver_col].to_numpy())
            )

        if self._group == 1:
            return bundles
        return bundles.groupBy("to").applyInArrow(relay_bundles, bundles.schema)


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using its upper 32 bits."""
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def to_compact_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each hash as its bucket ID followed by its lower 32 bits, the only bits shuffled.

    Bucket size is fixed, so the collision probability stays small and constant.
    """
    return hash_to_bucket(hashes, num_buckets) << 32 | hashes.astype(np.uint32)


def pack_cells(docs: pa.Table, **payloads: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Pack a chunk's (sorted buckets, values) pairs into one cell per bucket in the first pair."""
    bucket_ids, _ = next(iter(payloads.values()))
    bucket_ids = bucket_ids[mask_first_in_run(bucket_ids)]
    packed = {
        name: to_binary_array(
            values, np.append(np.searchsorted(buckets, bucket_ids), len(values))
        )
        for name, (buckets, values) in payloads.items()
    }
    return pa.table(
        {
            "chunk": pa.repeat(docs["to"][0], len(bucket_ids)),
            "bucket": bucket_ids,
            **packed,
        }
    )


def unpack_cells(
    cells: pa.Table, payload_col: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a payload column into flat values and per-cell offsets."""
    data, offsets = get_bytes_and_offsets(cells[payload_col])
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def build_replies(
    cells: pa.Table,
    cell_offsets: np.ndarray,
    where: np.ndarray | None = None,
    **payloads: np.ndarray,
) -> pa.Table:
    """Build replies with one value per request entry, optionally filtered by the `where` mask."""
    if where is not None:
        cell_offsets = counts_to_offsets(where)[cell_offsets]
        payloads = {name: values[where] for name, values in payloads.items()}
    packed = {
        name: to_binary_array(values, cell_offsets) for name, values in payloads.items()
    }
    replies = pa.table({"chunk": cells["chunk"], "bucket": cells["bucket"], **packed})
    return replies.filter(np.diff(cell_offsets) > 0)


def _schema(step: ExchangeStep) -> str:
    binary_cols = (
        *_ROUTING_COLUMNS,
        *(name + suffix for name in step.payloads for suffix in ("", _SIZES)),
    )
    return ", ".join(["to bigint", *(f"{name} binary" for name in binary_cols)])


def _bundle_cells(cells: pa.Table, destinations: np.ndarray) -> pa.Table:
    """Serialize cells column by column into one row per destination."""
    order = np.argsort(destinations, kind="stable")
    cells, destinations = cells.take(order), destinations[order]
    bundle_offsets = np.append(
        np.flatnonzero(mask_first_in_run(destinations)), len(destinations)
    )
    packed = {
        name: to_binary_array(cells[name].to_numpy().astype(np.int32), bundle_offsets)
        for name in _ROUTING_COLUMNS
    }
    for name in cells.column_names[len(_ROUTING_COLUMNS) :]:
        data, offsets = get_bytes_and_offsets(cells[name])
        packed[name] = to_binary_array(data, offsets[bundle_offsets])
        packed[name + _SIZES] = to_binary_array(
            np.diff(offsets).astype(np.int32), bundle_offsets
        )
    return pa.table({"to": destinations[bundle_offsets[:-1]], **packed})


def _unbundle_cells(bundles: pa.Table) -> pa.Table:
    def unpack_ints(name: str) -> np.ndarray:
        return unpack_cells(bundles, name, np.int32)[0].astype(np.int64)

    cells = {name: unpack_ints(name) for name in _ROUTING_COLUMNS}
    for name in bundles.column_names:
        if name + _SIZES in bundles.column_names:
            cells[name] = to_binary_array(
                get_bytes_and_offsets(bundles[name])[0],
                counts_to_offsets(unpack_ints(name + _SIZES)),
            )
    return pa.table(cells)


def _release_unused_memory(result: pa.Table) -> pa.Table:
    """Release freed memory that Arrow would pool for the worker's lifetime, and return `result`."""
    pa.default_memory_pool().release_unused()
    return result
