"""Substring deduplication: remove spans seen in an earlier document, using fixed-block anchors.

1. Index. Split each document into non-overlapping blocks of half the window size, so that every
   window contains a complete block.
2. Probe. Look up every block-sized word n-gram in the index. Most lookups miss.
3. Extend. Expand each hit and its matching block left and right to all enclosing windows. Windows
   are grouped by fingerprint, so the cost is linear rather than quadratic in the number of
   documents sharing a block. Overlapping or adjacent matches are merged into maximal spans.

A hash collision in step 2 only adds work. Step 3 treats two windows as equal if their bucket and an
independent 64-bit fingerprint match, giving about one false positive per 10^13 windows regardless
of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casemart.llm import arrays, exchange
from casemart.llm.exchange import DEFAULT_LAYOUT, Chunks, ExchangeLayout, ExchangeStep
from casemart.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    split_words,
    valid_utf8_text,
)

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, end: bigint, source_id: bigint>>"
)


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, layout: ExchangeLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Remove every span of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the remaining `text`, the original `n_words`,
    `n_removed`, and `repeats`. The latter lists the maximal duplicate spans as word offsets
    (0-based, end exclusive), each with the earliest document containing one of its windows. Windows
    are matched against the original input. Removing a word also removes its trailing whitespace;
    all other characters are preserved.

    Null text stays null and has zero words. Texts shorter than a window are kept, even if they are
    exact duplicates, as are spans repeated within a document or across rows with the same id. Null
    ids sort last. There is no limit on text length. Other columns are ignored, and empty input
    yields empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    chunks = Chunks(
        docs.select(col("doc_id").cast("bigint"), valid_utf8_text()), layout
    )
    index_params = {"block": (window + 1) // 2, "buckets": chunks.count}

    anchor_step = ExchangeStep(
        partial(_emit_blocks_and_probes, **index_params), ["probes", "blocks"]
    )
    hits = chunks.ask(anchor_step, ExchangeStep(_match_probes, ["hits"]))
    extend_step = ExchangeStep(
        partial(_extend_hits, window=window, **index_params), ["windows", "ids"]
    )
    matches = chunks.ask(
        extend_step, ExchangeStep(_match_windows, ["windows", "sources"]), knowing=hits
    )
    return chunks.read(
        matches, partial(_remove_matched_spans, window=window), _RESULT_SCHEMA
    )


def _emit_blocks_and_probes(docs: pa.Table, block: int, buckets: int) -> pa.Table:
    """Emit a chunk's distinct blocks and up to two copies of each probe, enough to detect duplicates."""
    words = split_words(docs["text"])
    keys = exchange.to_compact_keys(ngram_hashes(words.hashes(), block), buckets)
    is_full_ngram = words.begins_run(block)
    blocks = arrays.distinct(
        keys[is_full_ngram & (arrays.concat_ranges(0, words.counts) % block == 0)]
    )
    probes = np.sort(keys[is_full_ngram])
    probes = probes[arrays.mask_first_in_run(probes, 2)]
    return exchange.pack_cells(
        docs,
        probes=(probes >> 32, probes.astype(np.uint32)),
        blocks=(blocks >> 32, blocks.astype(np.uint32)),
    )


def _match_probes(cells: pa.Table) -> pa.Table:
    """Return the probes that match a block in this bucket, ignoring blocks with only a self-match."""
    block_keys, _ = exchange.unpack_cells(cells, "blocks", np.uint32)
    probes, offsets = exchange.unpack_cells(cells, "probes", np.uint32)
    match_ids = arrays.find_indices(probes, block_keys) + 1
    return exchange.build_replies(
        cells,
        offsets,
        (match_ids > 0) & (np.bincount(match_ids)[match_ids] > 1),
        hits=probes,
    )


def _extend_hits(
    docs: pa.Table, replies: pa.Table, window: int, block: int, buckets: int
) -> pa.Table:
    """Emit the windows that contain a hit, each with its two smallest document ids in the chunk."""
    docs = docs.sort_by("doc_id")
    words = split_words(docs["text"])
    hashes = words.hashes()
    hits, offsets = exchange.unpack_cells(replies, "hits", np.uint32)
    hits = np.repeat(replies["bucket"].to_numpy(), np.diff(offsets)) << 32 | hits
    is_hit = (
        arrays.find_indices(
            exchange.to_compact_keys(ngram_hashes(hashes, block), buckets), hits
        )
        >= 0
    )

    contains_hit = is_hit.copy()
    for shift in range(1, window - block + 1):
        contains_hit[:-shift] |= is_hit[shift:]
    starts = np.flatnonzero(contains_hit & words.begins_run(window))

    window_hashes = ngram_hashes(hashes, window)
    doc_ids = _get_word_doc_ids(docs, words)
    starts = starts[np.argsort(window_hashes[starts], kind="stable")]
    starts = starts[
        arrays.mask_first_in_run(window_hashes[starts])
        | arrays.mask_first_in_run(doc_ids[starts])
    ]
    starts = starts[arrays.mask_first_in_run(window_hashes[starts], 2)]
    bucket_ids = exchange.hash_to_bucket(
        ngram_hashes(hashes, window, seed=1)[starts], buckets
    )
    order = np.lexsort((starts, bucket_ids))
    starts = starts[order]
    bucket_ids = bucket_ids[order]
    return exchange.pack_cells(
        docs,
        windows=(bucket_ids, window_hashes[starts]),
        ids=(bucket_ids, doc_ids[starts]),
    )


def _match_windows(cells: pa.Table) -> pa.Table:
    """Return the windows that occur in an earlier document, each with the earliest such `doc_id`."""
    window_hashes, offsets = exchange.unpack_cells(cells, "windows", np.uint64)
    doc_ids, _ = exchange.unpack_cells(cells, "ids", np.int64)
    first_occurrence = arrays.find_indices(window_hashes, window_hashes)
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, first_occurrence, doc_ids)
    source_ids = min_doc_ids[first_occurrence]
    return exchange.build_replies(
        cells, offsets, source_ids < doc_ids, windows=window_hashes, sources=source_ids
    )


def _remove_matched_spans(docs: pa.Table, replies: pa.Table, window: int) -> pa.Table:
    """Merge a chunk's matched windows into maximal spans and remove them from the texts."""
    words = split_words(docs["text"])
    matched_hashes, _ = exchange.unpack_cells(replies, "windows", np.uint64)
    source_ids, _ = exchange.unpack_cells(replies, "sources", np.int64)
    match_indices = arrays.find_indices(
        ngram_hashes(words.hashes(), window), matched_hashes
    )
    starts = np.flatnonzero((match_indices >= 0) & words.begins_run(window))
    starts = starts[
        source_ids[match_indices[starts]] < _get_word_doc_ids(docs, words)[starts]
    ]

    rows = np.searchsorted(words.bounds, starts, "right") - 1
    first_windows = np.flatnonzero(
        arrays.mask_first_in_run(rows) | (np.diff(starts, prepend=0) > window)
    )
    span_starts = starts[first_windows]
    span_ends = np.maximum.reduceat(starts, first_windows) + window
    rows = rows[first_windows]
    offsets = np.searchsorted(rows, np.arange(len(docs) + 1))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": _remove_word_ranges(
                words, span_starts, span_ends, rows, docs["text"].is_null().to_numpy()
            ),
            "n_words": words.counts,
            "n_removed": np.diff(
                arrays.counts_to_offsets(span_ends - span_starts)[offsets]
            ),
            "repeats": arrays.to_struct_list_array(
                offsets,
                start=span_starts - words.bounds[rows],
                end=span_ends - words.bounds[rows],
                source_id=np.minimum.reduceat(
                    source_ids[match_indices[starts]], first_windows
                ),
            ),
        }
    )


def _remove_word_ranges(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    rows: np.ndarray,
    null_mask: np.ndarray,
) -> pa.Array:
    """Remove each word range [start, end) from the text at the corresponding index in `rows`."""
    text_ends = words.text_bounds[1:] - 1
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_lengths = np.minimum(next_word_starts, text_ends[rows]) - byte_starts
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        arrays.concat_ranges(byte_starts, byte_lengths)
    ] = False
    sizes = np.diff(words.text_bounds) - 1
    np.subtract.at(sizes, rows, byte_lengths)
    texts = arrays.to_binary_array(
        words.data[keep_mask], arrays.counts_to_offsets(sizes)
    ).view(pa.string())
    return texts.take(pa.array(np.arange(len(texts)), mask=null_mask))


def _get_word_doc_ids(docs: pa.Table, words: TokenizedTexts) -> np.ndarray:
    return np.repeat(docs["doc_id"].fill_null(2**63 - 1).to_numpy(), words.counts)
