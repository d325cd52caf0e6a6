"""Exact top-k cosine search in a bounded set of sparse vectors, with a block-max inverted index.

Each term's postings are split into blocks of consecutive vectors, and each block stores the term's
maximum weight (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). A
query uses these to compute an upper bound per block, scans blocks in descending order of that
bound, and stops when no bound reaches its k-th best score. Each step is vectorized across a batch
of queries.
"""

from typing import NamedTuple

import numpy as np

from casemart.llm import arrays
from casemart.llm.logistic import Sparse

# Maximum number of (query term, block) upper bounds held in memory at once.
_BOUNDS_PER_BATCH = 1 << 21


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and block, each pointing to a position in its block of `members`.

    Only non-empty `cells` (term * num_blocks + block) are stored, each with its maximum weight and
    posting offsets, so index size scales with the number of postings, not the vocabulary size.
    """

    members: np.ndarray
    cells: np.ndarray
    maxima: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    weights: np.ndarray


def build_index(vectors: Sparse, block_size: int = 128) -> BlockMaxIndex:
    """Index vectors with positive weights, grouping them into blocks by highest-weighted term."""
    by_weight = np.lexsort((-vectors.values, vectors.rows))
    top_entries = by_weight[arrays.mask_first_in_run(vectors.rows[by_weight])]
    sorted_ids = vectors.rows[
        top_entries[np.argsort(vectors.columns[top_entries], kind="stable")]
    ]
    num_blocks = 1 + len(sorted_ids) // block_size
    members = np.full(num_blocks * block_size, -1)
    members[: len(sorted_ids)] = sorted_ids

    block_ids, positions = np.divmod(
        arrays.find_indices(vectors.rows, sorted_ids), block_size
    )
    cells = vectors.columns * num_blocks + block_ids
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    weights = vectors.values[order]
    cell_starts = np.flatnonzero(arrays.mask_first_in_run(cells))
    return BlockMaxIndex(
        members.reshape(num_blocks, block_size),
        cells[cell_starts],
        np.maximum.reduceat(weights, cell_starts),
        np.append(cell_starts, len(cells)),
        positions[order],
        weights,
    )


def search(
    index: BlockMaxIndex, queries: Sparse, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and inner products of the top-k vectors for each query.

    Query entries must be sorted by row. Ties go to the lower vector ID. IDs are padded with -1 when
    fewer than k vectors share a term with the query.
    """
    top_ids = np.full((queries.shape[0], k), -1)
    scores = np.zeros((queries.shape[0], k))
    query_ids, counts = np.unique(queries.rows, return_counts=True)
    offsets = arrays.counts_to_offsets(counts)
    for batch in arrays.slice_by_weight(
        counts * max(index.members.shape), _BOUNDS_PER_BATCH
    ):
        entries = slice(offsets[batch.start], offsets[batch.stop])
        terms = queries.columns[entries]
        weights = queries.values[entries]
        top_ids[query_ids[batch]], scores[query_ids[batch]] = _search(
            index, counts[batch], terms, weights, k
        )
    return top_ids, scores


def _search(
    index: BlockMaxIndex,
    counts: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    num_blocks, block_size = index.members.shape
    starts = arrays.counts_to_offsets(counts)[:-1]
    upper_bounds = _compute_block_upper_bounds(index, counts, terms, weights)
    top_ids = np.full((len(counts), k), -1)
    scores = np.zeros((len(counts), k))

    active = np.arange(len(counts))
    for next_blocks in np.argsort(-upper_bounds, axis=1).T:
        active = active[upper_bounds[active, next_blocks[active]] > scores[active, -1]]
        if not len(active):
            break
        block_ids = next_blocks[active]
        entries = arrays.concat_ranges(starts[active], counts[active])
        query_indices = arrays.counts_to_row_indices(counts[active])
        cells = terms[entries] * num_blocks + block_ids[query_indices]
        posting_starts, posting_ends = index.bounds[
            np.searchsorted(index.cells, [cells, cells + 1])
        ]
        sizes = posting_ends - posting_starts
        postings = arrays.concat_ranges(posting_starts, sizes)
        products = np.bincount(
            np.repeat(query_indices * block_size, sizes) + index.places[postings],
            np.repeat(weights[entries], sizes) * index.weights[postings],
            len(active) * block_size,
        )
        candidate_ids = np.hstack([top_ids[active], index.members[block_ids]])
        candidate_scores = np.hstack(
            [scores[active], products.reshape(len(active), block_size)]
        )
        top_k = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
        top_ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
        scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
    return top_ids, scores


def _compute_block_upper_bounds(
    index: BlockMaxIndex, counts: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the inner product for each (query, block) pair."""
    num_blocks = len(index.members)
    starts, ends = np.searchsorted(
        index.cells, [terms * num_blocks, (terms + 1) * num_blocks]
    )
    sizes = ends - starts
    cell_indices = arrays.concat_ranges(starts, sizes)
    sums = np.bincount(
        np.repeat(arrays.counts_to_row_indices(counts) * num_blocks, sizes)
        + index.cells[cell_indices] % num_blocks,
        np.repeat(weights, sizes) * index.maxima[cell_indices],
        len(counts) * num_blocks,
    )
    # Add a margin for floating-point error, since bounds and scores are summed in different orders.
    return sums.reshape(len(counts), num_blocks) * (1 + 1e-9)
