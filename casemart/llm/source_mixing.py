"""Mix sources according to target weights into shards of fixed-length token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples a block count per source and locates the blocks through that source's permutation
(see `mix_schedule`). Slots are then joined to blocks by index. Tokens are words here. Planning uses
only token counts; text is shuffled once, at the end, and only if requested.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from casemart.llm.frames import let, row_key, total
from casemart.llm.mix_schedule import Schedule
from casemart.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, extract_words
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import with_running_totals
from casemart.workspace import materialize_to_parquet

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Skew threshold: maximum tokens from one row's duplicates to join to their text in a single task.
LANE_TOKENS = 4_000_000


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan for `docs`.

    `packed` holds each row's `stream` (source index) and its `start` token offset in that stream.
    `pieces` maps document spans to each `shard` and `slot`. A span is `length` tokens, beginning at
    token `first` of the row identified by `stream` and `start`. It is placed at `offset` in the
    block and belongs to the stream's given `epoch`.
    """

    docs: DataFrame
    packed: DataFrame
    pieces: DataFrame
    lane_tokens: int = LANE_TOKENS

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, tokens `taken` and `source`."""
        sampled_counts = self.pieces.groupBy("stream", "start", "size").agg(
            F.sum("length").alias("taken")
        )
        usage_df = self.packed.join(
            sampled_counts, ["stream", "start", "size"], "left"
        ).fillna({"taken": 0})
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: `source` and `tokens` for each `shard` and `slot`."""

        def slice_tokens(words: Column) -> Column:
            def with_tokens(piece: Column) -> Column:
                tokens = F.slice(words, piece["first"] + 1, piece["length"])
                return piece.withField("tokens", tokens)

            return transform("pieces", with_tokens)

        pieces = let(extract_words(col("row.text")), slice_tokens)
        sorted_pieces = sort_array(collect_list(struct("offset", "tokens")))
        return (
            self._rows_with_pieces("shard", "slot", "offset", "first", "length")
            .select("row.source", inline(pieces))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_pieces["tokens"]).alias("tokens"))
        )

    def documents(self) -> DataFrame:
        """Return the mix with the schema of `docs`, one row per sampled document and epoch.

        Fully sampled documents keep their text unchanged; others keep only the sampled spans.
        """
        text = col("row.text")

        def extract_sampled_text(pieces: Column) -> Column:
            def concat_spans(words: Column) -> Column:
                spans = transform(
                    pieces, lambda p: F.slice(words, p["first"] + 1, p["length"])
                )
                return concat_ws("", flatten(spans))

            words_with_whitespace = regexp_extract_all(
                text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            )
            is_fully_sampled = total(pieces["length"], "bigint") == col("size")
            return when(is_fully_sampled, text).otherwise(
                let(words_with_whitespace, concat_spans)
            )

        def get_epoch_text(epoch: Column) -> Column:
            return let(
                F.filter("pieces", lambda piece: piece["epoch"] == epoch),
                extract_sampled_text,
            )

        texts = transform(array_distinct("pieces.epoch"), get_epoch_text)
        return (
            self._rows_with_pieces("epoch", "first", "length")
            .select("row", explode(texts).alias("taken"))
            .select(col("row").withField("text", col("taken")).alias("row"))
            .select("row.*")
        )

    def _rows_with_pieces(self, *fields: str) -> DataFrame:
        """Return each sampled `row` with its `size` and the given fields of its `pieces`.

        Duplicate rows share a join key. Skewed keys are salted with a `lane` column, and their text
        is replicated for each salt value.
        """
        pieces = self.pieces.groupBy("key", "start", "size")
        pieces = pieces.agg(sort_array(collect_list(struct(*fields))).alias("pieces"))
        keyed_docs = self.docs.select(
            row_key("source", "text").alias("key"), struct("*").alias("row")
        )
        keyed_docs = keyed_docs.dropDuplicates(["key"])
        extra_salts = floor((F.sum("size") - F.max("size")) / self.lane_tokens)
        skewed_keys = materialize_to_parquet(
            self.packed.groupBy("key")
            .agg(extra_salts.alias("extra"))
            .where("extra > 0")
        )
        if skewed_keys.isEmpty():
            return pieces.join(keyed_docs, "key")

        max_salt = coalesce("extra", lit(0))
        pieces, keyed_docs = (
            lookup_join(df, skewed_keys, ["key"]) for df in (pieces, keyed_docs)
        )
        pieces = pieces.withColumn("lane", pmod(xxhash64("start"), max_salt + 1))
        keyed_docs = keyed_docs.withColumn("lane", explode(sequence(lit(0), max_salt)))
        return pieces.join(keyed_docs.drop("extra"), ["key", "lane"])


def cyclic_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2, 3, 1, 2, ... to the sources in order."""
    return {source: 1 + i % 3 for i, source in enumerate(sources)}


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus token count, allocated to sources by weight.

    `weights` is a mapping (missing sources get weight 0) or a function that builds one from all
    sources, sorted by code point with null last. Each target is capped at `max_epochs` times the
    source size, and the excess is redistributed by weight. Targets are met to the nearest token,
    and no row is sampled more than `max_epochs` times. Collects one row per source to the driver.

    Null is treated as a regular source. Null texts and texts without words have size 0 and are
    never sampled; long texts span blocks. Every row counts, including duplicates and rows with null
    ids. Other columns do not affect the plan, results are deterministic regardless of partitioning,
    and empty input yields an empty mix.
    """
    spark = docs.sparkSession
    source = col("source").cast("string")
    doc_sizes = materialize_to_parquet(
        docs.select(
            "doc_id",
            source.alias("source"),
            concat_ws(":", lit("source"), source).alias("tag"),
            row_key("source", "text").alias("key"),
            size(extract_words(col("text"))).cast("bigint").alias("size"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    sources = doc_sizes.groupBy("source", "tag").agg(F.sum("size").alias("source_size"))
    sources = sources.toArrow().sort_by("source")
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    weights = weights(names) if callable(weights) else weights
    source_weights = np.array([weights.get(name, 0) for name in names], float)
    targets = allocate_capped_shares(
        budget * sizes.sum(), source_weights, max_epochs * sizes
    )

    streams = sources.drop_columns("source").append_column("target", pa.array(targets))
    streams = streams.append_column("stream", pa.array(np.arange(len(names))))
    stream_docs = lookup_join(
        doc_sizes, materialize_to_parquet(spark.createDataFrame(streams)), ["tag"]
    ).drop("tag")
    # `serial` only breaks ties between duplicate rows, so any number of them can be partitioned.
    sort_keys = [xxhash64(lit(seed), "key"), "key", "serial"]
    packed = with_running_totals(
        stream_docs, sort_keys, {"end": col("size")}, within=["stream"]
    )
    packed = materialize_to_parquet(
        packed.withColumn("start", col("end") - col("size"))
    )

    schedule = Schedule(
        sizes, targets.round().astype(np.int64), block_tokens, shard_blocks, seed
    )
    return MixPlan(
        docs,
        packed,
        _join_slots_to_documents(packed, schedule.slots(spark), block_tokens),
    )


def allocate_capped_shares(
    amount: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `amount` by weight, redistributing any excess until no share exceeds its cap."""
    if amount < 0 or not (weights >= 0).all():
        raise ValueError("neither the budget nor a weight can be negative")
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (amount - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return shares


def _join_slots_to_documents(
    packed: DataFrame, slots: DataFrame, block_tokens: int
) -> DataFrame:
    """Join each slot to the documents that overlap its block.

    The merge hint prevents a broadcast join: Spark underestimates the size of `slots` because it is
    generated from a small range of shard numbers.
    """
    first_block, last_block = (
        expr(f"({position}) div {block_tokens:d}") for position in ("start", "end - 1")
    )
    spans = packed.where(col("size") > 0).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    block_start = col("block") * block_tokens
    span_start = greatest("start", block_start)
    span_end = least("end", block_start + col("filled"))
    return (
        spans.join(slots.hint("merge"), ["stream", "block"])
        .where(span_end > span_start)
        .select(
            *("shard", "slot", "epoch", "doc_id", "key", "stream", "start", "size"),
            (span_start - block_start).cast("int").alias("offset"),
            (span_start - col("start")).cast("int").alias("first"),
            (span_end - span_start).cast("int").alias("length"),
        )
    )
