"""Assign source blocks to the slots of each output shard.

Every draw depends only on the seed and its position, so tasks can generate their shards
independently and a retried task produces the same output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from casemart.llm import arrays

# Branching factor of the tree used to allocate draws. Its leaves are the shards.
_FAN_OUT = 64
_FEISTEL_ROUNDS = 6
_SLOTS_PER_TASK = 4_000_000
_SLOT_SCHEMA = "shard bigint, slot bigint, stream bigint, epoch bigint, block bigint, filled bigint"


@dataclass(frozen=True)
class Schedule:
    """Schedule for sampling `wanted[i]` tokens from stream i, which contains `sizes[i]` tokens.

    Streams are read in epochs. Each epoch reads the full blocks in its own pseudorandom order,
    followed by the trailing partial block. The last block drawn is truncated to the token budget.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The number of blocks drawn from each stream."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return `stream`, `epoch`, `block` and token count (`filled`) per `shard` and `slot`."""
        draws = self.draws
        n_slots = int(draws.sum())
        n_partitions = 1 + n_slots // _SLOTS_PER_TASK
        shards = spark.range(
            -(-n_slots // self.shard_blocks), numPartitions=n_partitions
        )

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
                for shard, offsets, counts in self.deal(
                    shard_range, 0, np.zeros_like(draws), draws
                ):
                    yield self._fill(shard, offsets, counts)

        return shards.mapInArrow(generate_slots, _SLOT_SCHEMA)

    def deal(
        self,
        shard_range: range,
        first_shard: int,
        offsets: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator:
        """Allocate `counts` draws per stream, starting at `offsets`, to shards from `first_shard`.

        Yields (shard, offsets, counts) for each shard in `shard_range` and prunes other subtrees.
        """
        n_shards = -(-int(counts.sum()) // self.shard_blocks)
        if n_shards == 1:
            yield first_shard, offsets, counts
            return
        rng = np.random.default_rng([self.seed, first_shard, n_shards])
        shards_per_child = 1
        while shards_per_child * _FAN_OUT < n_shards:
            shards_per_child *= _FAN_OUT
        for child_start in range(
            first_shard, min(first_shard + n_shards, shard_range.stop), shards_per_child
        ):
            child_counts = _sample_capped_multinomial(
                counts, shards_per_child * self.shard_blocks, rng
            )
            if child_start + shards_per_child > shard_range.start:
                yield from self.deal(shard_range, child_start, offsets, child_counts)
            offsets = offsets + child_counts
            counts = counts - child_counts

    def _fill(
        self, shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        streams = arrays.counts_to_row_indices(counts)
        sizes = self.sizes[streams]
        epochs, positions = np.divmod(
            arrays.concat_ranges(offsets, counts), self._blocks(sizes)
        )
        n_full_blocks = sizes // self.block_tokens
        stream_epoch_hashes = arrays.splitmix64(
            (streams << 32 | epochs).view(np.uint64)
        )
        keys = arrays.splitmix64(stream_epoch_hashes + self.seed)
        blocks = positions.copy()
        is_full = positions < n_full_blocks
        blocks[is_full] = permute_indices(
            positions[is_full], n_full_blocks[is_full], keys[is_full]
        )
        remaining_tokens = (
            np.minimum(self.wanted[streams] - epochs * sizes, sizes)
            - positions * self.block_tokens
        )
        return pa.record_batch(
            {
                "shard": np.full(len(streams), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(streams)
                ),
                "stream": streams,
                "epoch": epochs,
                "block": blocks,
                "filled": np.minimum(remaining_tokens, self.block_tokens),
            }
        )

    def _blocks(self, token_counts: np.ndarray) -> np.ndarray:
        return -(-token_counts // self.block_tokens)


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)` without materializing it.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """
    permuted = indices.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ arrays.splitmix64(keys[pending] + (right << 8 | round_index)) & mask,
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def _sample_capped_multinomial(
    capacities: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts in proportion to `capacities`, resampling any overflow."""
    counts = np.zeros_like(capacities)
    while shortfall := min(size, capacities.sum()) - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts
