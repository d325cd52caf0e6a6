"""Exact nearest neighbours of sparse vectors by cosine similarity, using block matrix multiplication.

A self-join on features would emit one row per vector pair and shared feature, which is quadratic
in a feature's frequency. Instead, vectors are grouped into tiles and features into shards. The
first stage multiplies each pair of tiles over one shard. The second sums the shards for a band of
vectors and emits only the pairs that meet the selection criteria.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from casemart.operators.ordering import top_rows

TILE_SIZE = 1024

# Similarities are compared at this precision so that floating-point error does not affect results.
DECIMALS = 9

_BAND_SIZE = 64
_FEATURES_PER_PRODUCT = 2048

_Key = tuple[pa.Scalar, ...]
_Batches = Iterator[pa.RecordBatch]


def find_similar_vectors(
    entries: DataFrame,
    num_vectors: int,
    num_tasks: int,
    *,
    least: float = 0.0,
    nearest: int | None = None,
    tile_vectors: int = TILE_SIZE,
) -> DataFrame:
    """Return vector pairs (`left`, `right`) with their `cosine` similarity and `shared` feature count.

    `entries` holds the positive entries (`vector`, `feature`, `weight`) of unit vectors with IDs 0
    to `num_vectors` - 1. A pair must share a feature and have a similarity >= `least`. If `nearest`
    is set, each vector keeps only that many neighbours, ranked by `position`; ties go to the lower ID.
    """
    width = max(min(num_vectors, tile_vectors), 1)
    num_tiles = max(math.ceil(num_vectors / width), 1)

    def multiply_shard(key: _Key, batches: _Batches) -> _Batches:
        left_offset, right_offset = (tile.as_py() * width for tile in key[:2])
        yield _split_into_bands(
            _multiply_tiles(batches, width), left_offset, right_offset
        )

    def select_neighbours(key: _Key, bands: _Batches) -> _Batches:
        partial_sums = (
            np.frombuffer(sums.as_buffer()) for batch in bands for sums in batch["sums"]
        )
        cosine, shared_counts = sum(partial_sums).reshape(2, -1, width)
        left, right = np.nonzero(_neighbour_mask(cosine, shared_counts, least, nearest))
        yield pa.record_batch(
            {
                "left": left + key[0].as_py(),
                "right": right + key[1].as_py(),
                "cosine": cosine[left, right],
                "shared": shared_counts[left, right].astype(np.int64),
            }
        )

    shard = pmod(xxhash64("feature"), lit(math.ceil(num_tasks / num_tiles)))
    similar_pairs = (
        _tile_pairs(entries, width, num_tiles)
        .withColumn("shard", shard)
        .drop("feature")
        .groupBy("left_tile", "right_tile", "shard")
        .applyInArrow(
            multiply_shard, "first_left bigint, first_right bigint, sums binary"
        )
        .groupBy("first_left", "first_right")
        .applyInArrow(
            select_neighbours, "left bigint, right bigint, cosine double, shared bigint"
        )
    )
    if nearest is None:
        return similar_pairs
    # A vector's global top-k neighbours are a subset of its per-tile top-k neighbours.
    return top_rows(
        similar_pairs, [F.round("cosine", DECIMALS).desc(), "right"], nearest, ["left"]
    )


def _tile_pairs(entries: DataFrame, width: int, num_tiles: int) -> DataFrame:
    """Return one row per feature and pair of tiles that share it, with the entries from each tile."""
    entry = struct((col("vector") % width).alias("slot"), "weight")
    by_tile = entries.groupBy("feature", floor(col("vector") / width).alias("tile"))
    tile_entries = by_tile.agg(collect_list(entry).alias("cells"))
    left = tile_entries.toDF("feature", "left_tile", "left_cells")
    right = tile_entries.toDF("feature", "right_tile", "right_cells")
    # A feature found in only one vector of a tile contributes nothing to pairs within that tile.
    same_tile_pairs = left.where(size("left_cells") > 1).withColumns(
        {"right_tile": col("left_tile"), "right_cells": col("left_cells")}
    )
    if num_tiles == 1:
        return same_tile_pairs
    return same_tile_pairs.unionByName(
        left.join(right, "feature").where("left_tile <> right_tile")
    )


def _multiply_tiles(batches: _Batches, width: int) -> np.ndarray:
    """Compute two left-by-right matrices: dot products and shared feature counts."""
    sums = np.zeros((2, width, width))
    for batch in batches:
        for start in range(0, len(batch), _FEATURES_PER_PRODUCT):
            chunk = batch.slice(start, _FEATURES_PER_PRODUCT)
            left = _to_dense(chunk["left_cells"], width)
            right = _to_dense(chunk["right_cells"], width)
            sums += (left.T @ right, np.sign(left).T @ np.sign(right))
    return sums


def _to_dense(sparse_rows: pa.ListArray, width: int) -> np.ndarray:
    """Build a dense matrix with one row per feature and one column per vector in the tile."""
    column_indices, weights = sparse_rows.flatten().flatten()
    row_indices = np.repeat(
        np.arange(len(sparse_rows)), pc.list_value_length(sparse_rows)
    )
    matrix = np.zeros((len(sparse_rows), width))
    matrix[row_indices, column_indices] = weights
    return matrix


def _split_into_bands(
    sums: np.ndarray, left_offset: int, right_offset: int
) -> pa.RecordBatch:
    """Split a tile product into bands of left vectors, zeroing each vector's product with itself."""
    if left_offset == right_offset:
        sums = sums * (1 - np.eye(sums.shape[1]))
    starts = range(0, sums.shape[1], _BAND_SIZE)
    return pa.record_batch(
        {
            "first_left": [left_offset + start for start in starts],
            "first_right": [right_offset] * len(starts),
            "sums": [sums[:, start : start + _BAND_SIZE].tobytes() for start in starts],
        }
    )


def _neighbour_mask(
    cosine: np.ndarray, shared_counts: np.ndarray, least: float, nearest: int | None
) -> np.ndarray:
    rounded_cosine = cosine.round(DECIMALS)
    mask = (shared_counts > 0) & (rounded_cosine >= least)
    if nearest is not None:
        ranked_indices = np.argsort(
            np.where(mask, -rounded_cosine, np.inf), kind="stable"
        )
        np.put_along_axis(mask, ranked_indices[:, nearest:], False, axis=1)
    return mask
