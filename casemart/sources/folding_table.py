"""A merge-on-read Parquet table whose write cost depends on batch size, not key distribution."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.operators.reshape import empty_dataframe
from casemart.operators.sizing import estimated_bytes
from casemart.sources import files
from casemart.sources.tables import replace_table, table_path


class SegmentedTable:
    """A single-writer table that stores batches as segments and merges them on read with `fold`.

    `fold` must give the same result however rows are grouped, e.g. keeping the latest row per key.
    The newest segments are compacted once their combined size reaches that of the previous segment,
    so both segment count and write amplification are logarithmic. The manifest is committed last,
    so an interrupted write leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        self.folder = folder
        self._spark = spark
        self._path = table_path(folder, name)
        self._manifest_path = files.child(self._path, "_manifest")
        self._fold = fold

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        manifest = self._manifest()
        if not manifest:
            raise FileNotFoundError(f"nothing has been added to {self._path}")
        schema = StructType.fromJson(manifest["schema"])
        return self._folded(
            manifest["segments"], schema, manifest.get("newest_folded", True)
        )

    def additions(self) -> int:
        """Return the number of committed batches, usable as a sequence number for new rows."""
        return self._manifest().get("additions", 0)

    def add(
        self, rows: DataFrame, batch_id: int | None = None, *, folded: bool = True
    ) -> None:
        """Append a batch of rows, skipping micro-batches that are already committed.

        If `folded` is false, `fold` is applied to the rows on every read until they are compacted.
        The table schema is the union of all batch schemas; missing columns are filled with nulls.
        """
        manifest = {"segments": [], "batch": -1, "additions": 0} | self._manifest()
        if batch_id is not None:
            if batch_id <= manifest["batch"]:
                return
            manifest["batch"] = batch_id
        segments = [*manifest["segments"], self._write(rows, manifest["segments"])]

        schema = rows.schema
        if "schema" in manifest:
            existing_schema_df = empty_dataframe(
                self._spark, StructType.fromJson(manifest["schema"])
            )
            schema = existing_schema_df.unionByName(
                rows, allowMissingColumns=True
            ).schema

        start = len(segments) - 1
        while (
            start
            and sum(size for _, size in segments[start:]) >= segments[start - 1][1]
        ):
            start -= 1
        if start < len(segments) - 1:
            segments[start:] = [
                self._write(self._folded(segments[start:], schema), segments)
            ]
            folded = True

        manifest |= {"segments": segments, "schema": schema.toNullable().jsonValue()}
        manifest["newest_folded"] = folded
        manifest["additions"] += 1
        files.write_state(self._spark, self._manifest_path, manifest)

    def _manifest(self) -> dict:
        manifest = files.read_latest_state(self._spark, self._manifest_path)
        if manifest and "segments" not in manifest:
            raise ValueError(f"{self._path} holds another kind of table")
        return manifest

    def _write(self, rows: DataFrame, active_segments: Sequence[Sequence]) -> list:
        """Write a segment and return its name and size. Reuses directories freed by compaction."""
        used_names = {name for name, _ in active_segments}
        name = next(name for n in count() if (name := f"segment-{n}") not in used_names)
        return [name, estimated_bytes(replace_table(rows, self._path, name))]

    def _folded(
        self,
        segments: Sequence[Sequence],
        schema: StructType,
        newest_folded: bool = True,
    ) -> DataFrame:
        paths = (
            files.literal_pattern(table_path(self._path, name)) for name, _ in segments
        )
        rows = self._spark.read.schema(schema).parquet(*paths)
        return self._fold(rows) if len(segments) > 1 or not newest_folded else rows
