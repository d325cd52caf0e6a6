"""A copy-on-write Parquet table in which a merge rewrites only the affected buckets."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from casemart.operators.reshape import empty_dataframe
from casemart.operators.sizing import SMALL_TABLE_BYTES, estimated_bytes
from casemart.sources import files
from casemart.sources.tables import table_path

DEFAULT_BUCKETS = 1024
_MAX_BUCKETS = 16384
_BYTES_PER_BUCKET = 256 << 20


@dataclass
class _Manifest:
    buckets: int
    version: int = 0
    schema: dict | None = None
    live_side: dict[str, int] = field(default_factory=dict)
    named_batches: list[str] = field(default_factory=list)
    last_numbered_batch: int = -1

    def has(self, batch_id: int | str | None) -> bool:
        if isinstance(batch_id, int):
            return batch_id <= self.last_numbered_batch
        return batch_id in self.named_batches

    def record(self, batch_id: int | str | None) -> None:
        if isinstance(batch_id, int):
            self.last_numbered_batch = batch_id
        elif batch_id is not None:
            self.named_batches.append(batch_id)


class MergeTable:
    """A hash-bucketed, single-writer table.

    Each bucket has two directories. A merge reads the active one, writes the inactive one and then
    commits the swap in the manifest, so an interrupted merge leaves the table unchanged. The number
    of buckets is fixed by the first merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.folder = folder
        self._spark = spark
        self._path = table_path(folder, name)
        self._manifest_path = files.child(self._path, "_manifest")
        self._buckets = buckets

    @classmethod
    def sized_for(cls, reference_df: DataFrame, folder: str, name: str) -> "MergeTable":
        """Create a table with a bucket count based on the estimated size of `reference_df`."""
        spark = reference_df.sparkSession
        size_bytes = estimated_bytes(reference_df)
        min_buckets = min(
            2 + size_bytes // SMALL_TABLE_BYTES, spark.sparkContext.defaultParallelism
        )
        buckets = min(max(min_buckets, size_bytes // _BYTES_PER_BUCKET), _MAX_BUCKETS)
        return cls(spark, folder, name, buckets)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"nothing has been merged into {self._path}")
        return self._read_buckets(manifest, manifest.live_side)

    def merge(
        self,
        incoming_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | str | None = None,
    ) -> None:
        """Rewrite the buckets for the incoming `keys` with `merge_fn(existing_df, incoming_df)`.

        Both inputs and the result must have the same columns, and the result must contain at least
        one row per incoming key. Non-idempotent merges need a `batch_id`, either a name or a
        monotonically increasing micro-batch ID; batches that are already committed are skipped.
        """
        manifest = self._manifest()
        if manifest.has(batch_id):
            return
        manifest.schema = manifest.schema or incoming_df.schema.toNullable().jsonValue()
        bucket = pmod(xxhash64(*keys), lit(manifest.buckets)).cast("string")
        affected_buckets = [
            row[0] for row in incoming_df.select(bucket).distinct().collect()
        ]
        next_side = {
            name: 1 - manifest.live_side.get(name, 1) for name in affected_buckets
        }

        merged_df = merge_fn(
            self._read_buckets(manifest, affected_buckets), incoming_df
        )
        is_side_one = col("_bucket").isin(
            [name for name in affected_buckets if next_side[name]]
        )
        (
            merged_df.withColumn("_bucket", bucket)
            .hint("rebalance", "_bucket")
            .withColumn("_side", is_side_one.cast("int"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._path, "overwrite", ["_side", "_bucket"])
        )

        manifest.schema = merged_df.schema.toNullable().jsonValue()
        manifest.live_side.update(next_side)
        manifest.record(batch_id)
        files.write_state(self._spark, self._manifest_path, asdict(manifest))

    def _read_buckets(self, manifest: _Manifest, buckets: Iterable[str]) -> DataFrame:
        root = files.literal_pattern(self._path)
        bucket_paths = [
            files.child(root, f"_side={manifest.live_side[name]}/_bucket={name}")
            for name in buckets
            if name in manifest.live_side
        ]
        schema = StructType.fromJson(manifest.schema)
        if not bucket_paths:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*bucket_paths)

    def _manifest(self) -> _Manifest:
        state = files.read_latest_state(self._spark, self._manifest_path)
        return _Manifest(**state) if state else _Manifest(self._buckets)
