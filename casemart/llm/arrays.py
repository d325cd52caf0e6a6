"""NumPy and Arrow helpers for work inside a task.

Ragged data is held as one flat array plus `bounds`: row i owns `flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers one to one, with the output function of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of rows that have these numbers of entries."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """The row of each entry, for rows that have these numbers of entries."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive integers from `starts[i]`, for each i in turn."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def mask_first_in_run(values: np.ndarray, first: int = 1) -> np.ndarray:
    """For sorted values: whether each is among the `first` of its run of equal ones."""
    heads = np.ones(len(values), bool)
    heads[first:] = values[first:] != values[:-first]
    return heads


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[mask_first_in_run(values)]


def sort_unique_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's different values in order, and their bounds. Reorders `values`."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    kept = mask_first_in_run(values)
    kept[bounds[bounds < len(values)]] = True
    return values[kept], counts_to_offsets(kept)[bounds]


def find_indices(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The first index of each value within `known`, or -1."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(known))
        .fill_null(-1)
        .to_numpy()
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of all rows, each weighing at most `limit` plus its last row."""
    heads = np.flatnonzero(mask_first_in_run(counts_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*heads.tolist(), len(weights)])
    )


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column that has no nulls, and the bounds of its rows."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column in which each row holds the bytes of its values."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column of ragged data."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_list_array(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """A list column whose entries are structs of these fields."""
    return to_list_array(pa.record_batch(fields).to_struct_array(), bounds)
