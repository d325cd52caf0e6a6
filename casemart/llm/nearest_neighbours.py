"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors and queries are range partitioned and sorted together along several Hilbert curves, and each
curve is split into windows with equal vector counts. A query is scored against its own window and
the adjacent ones on every curve, and the candidates are merged and ranked by their exact scores.

The search range depends on the data, so it is tuned: brute force gives the ground truth for a
sample of the queries, and the smallest range that meets the target recall is used. Clustered data
needs only a small part of each curve. Unstructured data needs a fixed fraction, as with any index.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from casemart.llm import arrays
from casemart.llm.frames import bounded_sample, literal_table, total
from casemart.llm.hilbert import HilbertCurves, fit_curves
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import with_running_totals, top_rows
from casemart.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

# Maximum number of vectors a task holds in memory. Wider searches use more windows instead.
MAX_WINDOW = 8192

_SCORES_PER_BATCH = 1 << 21
_CANDIDATE_SCHEMA = "point string, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` of each query and the tuned search parameters.

    `window` is the number of vectors per window, and `reach` the number of windows searched on each
    side of a query's own. `recall` is the fraction of sampled true neighbours within that range.
    """

    neighbours: DataFrame
    window: int
    reach: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    curves: int = 8,
    target_recall: float = 0.96,
    sample_vectors: int = 4000,
    sample_queries: int = 200,
    max_window: int = MAX_WINDOW,
    seed: int = 0,
) -> SearchResult:
    """Find the approximate top `k` vectors per query. Both inputs need `vec_id` and `embedding`.

    The neighbours have `query_id`, `rank` (1 to `k`), `vec_id` and `score` (the inner product in
    double precision). Ties go to the smaller id, and a query's own id is excluded. `sample_vectors`
    and `sample_queries` size the samples for curve fitting and reach tuning; every row is indexed.

    Rows are dropped if their id is null, or their vector is null, zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate ids keep their highest score. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    valid_queries = _prepare_vectors(queries)
    # Fetch one extra neighbour because the query's self-match is dropped later.
    entries = _build_index_entries(_prepare_vectors(vectors), valid_queries, k + 1)
    is_indexed = ~col("is_query")
    norm = sqrt(total(transform("vector", lambda x: x.cast("double") * x)))
    n_vectors, width, max_norm = entries.agg(
        count_if(is_indexed), F.max(size("vector")), F.max(when(is_indexed, norm))
    ).first()
    if not n_vectors:
        return SearchResult(
            literal_table(vectors.sparkSession, [], _RESULT_SCHEMA), 0, 0, 1.0
        )

    sample = bounded_sample(
        entries.where(is_indexed), ["point", "vec_id"], sample_vectors
    ).toArrow()
    fitted_curves = fit_curves(
        _to_padded_matrix(sample["vector"], width), max_norm, curves, seed
    )
    index_df = materialize_to_parquet(
        entries.join(_compute_curve_positions(entries, fitted_curves, width), "entry")
    )
    ground_truth = _sample_ground_truth_positions(
        index_df, width, k + 1, sample_queries
    )
    window, reach, recall = _tune_search_window(
        ground_truth, target_recall, k + 1, max_window
    )
    log.info(
        "%d of %d vectors to either side give a recall of %.3f",
        window * reach,
        n_vectors,
        recall,
    )

    candidates = _assign_windows(index_df, window, reach, n_vectors).mapInArrow(
        partial(_search_windows, width=width, k=k + 1), _CANDIDATE_SCHEMA
    )
    return SearchResult(
        _rank_candidates(valid_queries, candidates, k), window, reach, recall
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and return `vec_id`, `vector` and its 128-bit hash as `point`."""
    vector = col("embedding")
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    double_vector = vector.cast("array<double>")
    vector_hash = concat_ws(
        ":", *(F.hex(xxhash64(lit(salt), double_vector)) for salt in (0, 1))
    )
    return df.where(is_valid).select(
        col("vec_id").cast("bigint"), vector_hash.alias("point"), vector.alias("vector")
    )


def _limit_rows_per_point(
    df: DataFrame, order_by: list[Column | str], limit: int
) -> DataFrame:
    """Keep the first `limit` distinct rows per point. Tasks shuffle only their local top rows."""
    rank = dense_rank().over(Window.partitionBy("point").orderBy(*order_by))
    return (
        df.withColumn("place", rank)
        .where(col("place") <= limit)
        .drop("place")
        .distinct()
    )


def _build_index_entries(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union vectors and queries into index entries, limiting duplicates to avoid skewed windows.

    Identical queries share a result. Of identical vectors, only the k smallest ids can be returned.
    """
    indexed_df = _limit_rows_per_point(vectors, ["vec_id"], k)
    entries = indexed_df.unionByName(
        queries.drop("vec_id").distinct(), allowMissingColumns=True
    )
    entry_columns = {
        "is_query": col("vec_id").isNull(),
        "entry": monotonically_increasing_id(),
    }
    return materialize_to_parquet(entries.withColumns(entry_columns))


def _compute_curve_positions(
    entries: DataFrame, curves: HilbertCurves, width: int
) -> DataFrame:
    """Compute each entry's `places`: the number of indexed vectors preceding it on each curve."""

    def add_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            keys = curves.keys(_to_padded_matrix(batch["vector"], width), is_query)
            key_lists = arrays.to_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )
            yield batch.drop_columns("vector").append_column("keys", key_lists)

    with_tiebreaker = entries.select(
        "entry", xxhash64("point").alias("tie"), "vec_id", "is_query", "vector"
    )
    schema = (
        "entry bigint, tie bigint, vec_id bigint, is_query boolean, keys array<bigint>"
    )
    keyed_df = with_tiebreaker.mapInArrow(add_curve_keys, schema)
    keyed_df = keyed_df.select("*", posexplode("keys").alias("curve", "key")).drop(
        "keys"
    )
    indexed_flag = (~col("is_query")).cast("bigint")
    ordered_df = with_running_totals(
        keyed_df, ["key", "tie", "vec_id"], {"seen": indexed_flag}, within=["curve"]
    )
    curve_position = struct("curve", (col("seen") - indexed_flag).alias("place"))
    positions = sort_array(collect_list(curve_position))["place"]
    return ordered_df.groupBy("entry").agg(positions.alias("places"))


def _sample_ground_truth_positions(
    index_df: DataFrame, width: int, k: int, sample_queries: int
) -> np.ndarray:
    """Return positions of sampled queries and their true neighbours, shaped (pairs, 2, curves)."""
    sample = bounded_sample(
        index_df.where("is_query"), ["point"], sample_queries
    ).toArrow()
    vectors_df = index_df.where(~col("is_query")).select(
        "vec_id", "point", "vector", "places"
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = _to_padded_matrix(sample["vector"], width)
        for batch in batches:
            vectors = _to_padded_matrix(batch["vector"], width)
            for query_idx, vector_idx, scores in _find_top_k(
                queries, vectors, batch["vec_id"].to_numpy(), k
            ):
                matches = batch.drop_columns("vector").take(vector_idx)
                yield matches.append_column("asker", query_idx).append_column(
                    "score", scores
                )

    schema = (
        "vec_id bigint, point string, places array<bigint>, asker bigint, score double"
    )
    candidates = vectors_df.mapInArrow(brute_force_search, schema)
    ground_truth = top_rows(
        candidates, [desc("score"), "vec_id"], k, within=["asker"]
    ).collect()
    points = sample["point"].to_pylist()
    positions = sample["places"].to_pylist()
    # Exclude vectors identical to the query, as these trivial matches would inflate recall.
    return np.array(
        [
            (positions[row.asker], row.places)
            for row in ground_truth
            if row.point != points[row.asker]
        ]
    )


def _tune_search_window(
    ground_truth: np.ndarray, target_recall: float, k: int, max_window: int
) -> tuple:
    """Widen the search until it meets `target_recall`; return the window size, reach and recall."""
    span = 2 * k
    while True:
        reach = math.ceil(span / max_window)
        window = math.ceil(span / reach)
        if not len(ground_truth):
            return window, reach, 1.0
        window_distances = np.abs(
            ground_truth[:, 0] // window - ground_truth[:, 1] // window
        )
        recall = float((window_distances.min(axis=1) <= reach).mean())
        if recall >= min(target_recall, 1):
            return window, reach, recall
        span = math.ceil(1.1 * span)


def _assign_windows(
    index_df: DataFrame, window: int, reach: int, n_vectors: int
) -> DataFrame:
    """Replicate and partition entries by `cell` (curve and window), with queries sorted last."""
    n_windows = math.ceil(n_vectors / window)
    window_id = floor(col("place") / window)
    radius = when(col("is_query"), reach).otherwise(0)
    columns = ["is_query", "point", "vec_id", "vector"]
    return (
        index_df.select(*columns, posexplode("places").alias("curve", "place"))
        .withColumn("window", explode(sequence(window_id - radius, window_id + radius)))
        .where(col("window").between(0, n_windows - 1))
        .select(
            *columns,
            (col("curve").cast("bigint") * n_windows + col("window")).alias("cell"),
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query")
    )


def _search_windows(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one cell's vectors at a time and yield the top k for each of its streamed queries."""
    current_cell, buffer = None, []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        run_starts = np.flatnonzero(
            arrays.mask_first_in_run(cells) | arrays.mask_first_in_run(is_query)
        )
        for start, end in pairwise([*run_starts.tolist(), len(batch)]):
            run = batch[start:end]
            if cells[start] != current_cell:
                current_cell, buffer = cells[start], []
            if not is_query[start]:
                buffer.append(
                    (
                        _to_padded_matrix(run["vector"], width),
                        run["vec_id"].to_numpy().copy(),
                    )
                )
                continue
            vectors, ids = map(np.concatenate, zip(*buffer))
            for query_idx, vector_idx, scores in _find_top_k(
                _to_padded_matrix(run["vector"], width), vectors, ids, k
            ):
                point = run["point"].take(query_idx)
                yield pa.record_batch(
                    {"point": point, "vec_id": ids[vector_idx], "score": scores}
                )


def _find_top_k(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield query indices, vector indices and scores of each query's top k, in chunks of queries.

    A matrix product selects the candidates. They are then rescored in dimension order, so a pair
    gets exactly the same floating-point score wherever it is evaluated.
    """
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for chunk in arrays.slice_by_weight(
        np.full(len(queries), len(vectors)), _SCORES_PER_BATCH
    ):
        approx_scores = queries[chunk] @ vectors.T
        kth_score = np.partition(approx_scores, max(len(vectors) - k, 0), axis=1)[
            :, max(len(vectors) - k, 0)
        ]
        tolerance = 1e-12 * max_norm * np.linalg.norm(queries[chunk], axis=1)
        query_idx, vector_idx = np.nonzero(
            ~(approx_scores < (kth_score - tolerance)[:, None])
        )
        query_idx = query_idx + chunk.start
        scores = np.zeros(len(vector_idx))
        for query_component, vector_component in zip(queries.T, vectors.T):
            scores += query_component[query_idx] * vector_component[vector_idx]
        top_k = np.lexsort((ids[vector_idx], -scores, query_idx))[
            arrays.mask_first_in_run(query_idx, k)
        ]
        yield query_idx[top_k], vector_idx[top_k], scores[top_k]


def _rank_candidates(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge the candidates per point, join them to the queries and keep each query's top k."""
    order_by = [desc("score"), "vec_id"]
    merged = _limit_rows_per_point(candidates, order_by, k + 1).groupBy("point")
    merged = materialize_to_parquet(
        merged.agg(collect_list(struct("vec_id", "score")).alias("found"))
    )
    scores = (
        lookup_join(
            queries.select(col("vec_id").alias("query_id"), "point"), merged, ["point"]
        )
        .select("query_id", inline("found"))
        .where(col("vec_id") != col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_rows(scores, order_by, k, within=["query_id"])
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one zero-padded row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
