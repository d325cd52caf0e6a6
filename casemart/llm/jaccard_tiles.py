"""Task-level routines for the Jaccard join: shingle texts and find matches within a tile."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm import arrays
from casemart.llm.words import ngram_hashes, split_words
from casemart.operators.components import local_components

# Allocate about four signature bits for each shingle by which two matching sets may differ.
_BITS_PER_DIFFERENCE = 4
_MAX_SIGNATURE_WORDS = 64
_LOOKUPS_PER_BATCH = 1 << 20


def shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad short texts to the length of one shingle.
    offsets = arrays.counts_to_offsets(np.maximum(words.counts, shingle_words))
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = ngram_hashes(hashes, shingle_words)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    return arrays.sort_unique_per_row(shingles, arrays.counts_to_offsets(counts))


def link_tile(tile: pa.Table, shingle_words: int, threshold: Fraction) -> pa.Table:
    """Find matches between two size bands, or within a single band.

    Returns one row per matched `node` rather than per pair. `root` is the smallest node in its
    component within the tile, and `links` is the total document count of the nodes it matches.
    """
    tile = tile.sort_by([(name, "ascending") for name in ("family", "n_shingles")])
    shingles, offsets = shingle_sets(tile["text"], shingle_words)
    sizes = np.diff(offsets)
    group_ids = np.cumsum(arrays.mask_first_in_run(tile["family"].to_numpy())) - 1

    def filter_by_threshold(
        a: np.ndarray, b: np.ndarray, differences: np.ndarray
    ) -> tuple:
        overlap = (sizes[a] + sizes[b] - differences) // 2
        union = sizes[a] + sizes[b] - overlap
        meets_threshold = overlap * threshold.denominator >= union * threshold.numerator
        return a[meets_threshold], b[meets_threshold]

    a, b = _find_size_compatible_pairs(
        group_ids, sizes, tile["reach"].to_numpy(), tile["band"].to_numpy()
    )
    a, b = filter_by_threshold(
        a,
        b,
        _hamming_distance(_build_bitmap_signatures(shingles, sizes, threshold), a, b),
    )
    a, b = filter_by_threshold(
        a, b, _symmetric_difference_size(shingles, sizes, group_ids, a, b)
    )

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    components = local_components(pa.table({"a": a, "b": b}))
    roots = nodes.copy()
    roots[components["node"].to_numpy()] = nodes[components["root"].to_numpy()]
    node_links = pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    )
    return node_links.filter(link_counts > 0)


def _find_size_compatible_pairs(
    group_ids: np.ndarray,
    sizes: np.ndarray,
    max_match_sizes: np.ndarray,
    bands: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return same-group pairs that pass the size filter; only cross-band pairs if given two bands."""
    stride = max(max_match_sizes.max(), sizes.max()) + 1
    ends = np.searchsorted(
        group_ids * stride + sizes, group_ids * stride + max_match_sizes, "right"
    )
    starts = np.arange(len(sizes)) + 1
    counts = np.maximum(ends - starts, 0)
    a = arrays.counts_to_row_indices(counts)
    b = arrays.concat_ranges(starts, counts)
    is_candidate = (max_match_sizes[b] >= sizes[a]) & (
        (bands[a] != bands[b]) | (bands.min() == bands.max())
    )
    return a[is_candidate], b[is_candidate]


def _build_bitmap_signatures(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build a bitmap per set by flipping one bit per shingle. The shape is (64-bit words, sets)."""
    max_differences = 2 * sizes.mean() * float((1 - threshold) / (1 + threshold))
    n_words = min(
        1 + int(_BITS_PER_DIFFERENCE * max_differences) // 64, _MAX_SIGNATURE_WORDS
    )
    bitmaps = np.zeros(n_words * len(sizes), np.uint64)
    word_indices = ((shingles >> 6) % n_words).view(np.int64) * len(
        sizes
    ) + arrays.counts_to_row_indices(sizes)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & 63))
    return bitmaps.reshape(n_words, -1)


def _hamming_distance(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the differing signature bits of each pair.

    A bit can only differ if one set lacks a shingle, so this gives an upper bound on the overlap.
    """
    distances = np.zeros(len(a), np.int64)
    for word in signatures:
        distances += np.bitwise_count(word[a] ^ word[b])
    return distances


def _symmetric_difference_size(
    shingles: np.ndarray,
    sizes: np.ndarray,
    group_ids: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Compute the exact size of each pair's symmetric difference by intersecting sorted arrays.

    Two sets have the same symmetric difference as their diffs against any reference set. Near
    duplicates have small diffs against their group's majority shingles, so those short arrays are
    intersected instead of the full sets.
    """
    rows, diff_ids = _diff_from_group_majority(shingles, sizes, group_ids)
    diff_counts = np.bincount(rows, minlength=len(sizes))
    differences = diff_counts[a] + diff_counts[b]

    is_shared = np.bincount(diff_ids)[diff_ids] > 1
    rows = rows[is_shared]
    diff_ids = diff_ids[is_shared]
    sorted_keys = np.append(rows << 32 | diff_ids, 2**63 - 1)
    offsets = np.searchsorted(rows, np.arange(len(sizes) + 1))
    lookup_counts = np.diff(offsets)[a]
    for batch in arrays.slice_by_weight(lookup_counts, _LOOKUPS_PER_BATCH):
        counts = lookup_counts[batch]
        probe_keys = (
            np.repeat(b[batch] << 32, counts)
            | diff_ids[arrays.concat_ranges(offsets[a[batch]], counts)]
        )
        found = sorted_keys[np.searchsorted(sorted_keys, probe_keys)] == probe_keys
        differences[batch] -= 2 * np.diff(
            arrays.counts_to_offsets(found)[arrays.counts_to_offsets(counts)]
        )
    return differences


def _diff_from_group_majority(
    shingles: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (row, shingle id) pairs where a set differs from its group's majority."""
    rows = arrays.counts_to_row_indices(sizes)
    _, first_indices, shingle_ids, frequencies = np.unique(
        shingles + group_ids[rows].view(np.uint64),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    shingle_groups = group_ids[rows[first_indices]]
    majority_ids = np.flatnonzero(
        2 * frequencies > np.bincount(group_ids)[shingle_groups]
    )
    majority_ids = majority_ids[np.argsort(shingle_groups[majority_ids])]
    offsets = np.searchsorted(
        shingle_groups[majority_ids], np.arange(group_ids[-1] + 2)
    )
    counts = np.diff(offsets)[group_ids]
    expected_keys = (
        arrays.counts_to_row_indices(counts) << 32
        | majority_ids[arrays.concat_ranges(offsets[group_ids], counts)]
    )
    diff_keys = np.setxor1d(rows << 32 | shingle_ids, expected_keys, assume_unique=True)
    return diff_keys >> 32, diff_keys & 0xFFFFFFFF
