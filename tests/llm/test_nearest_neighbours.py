import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casemart.llm import queries
from casemart.llm.hilbert import hilbert_keys
from casemart.llm.nearest_neighbours import nearest_neighbours
from tests.llm.corpora import with_conflicting_columns


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def compute_recall(neighbours, vectors, k):
    """Return recall@k against brute force for queries whose ID (row index) is divisible by 20."""
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    exact_top_k = np.argsort(-scores.round(12), axis=1, kind="stable")[:, :k]
    actual = neighbours.collect()
    assert len(actual) == exact_top_k.size
    assert all(
        row.score == pytest.approx(scores[row.query_id // 20, row.vec_id])
        for row in actual
    )
    return np.mean([row.vec_id in exact_top_k[row.query_id // 20] for row in actual])


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(queries.embedding_neighbours(spark, sample_dir), vectors, 20)
        >= 0.9
    )


def test_small_window_achieves_high_recall_on_clustered_vectors_with_duplicates(
    many_tasks,
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 24)).repeat(60, axis=0)
    vectors += 0.1 * rng.normal(size=(6000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    df = embeddings(many_tasks, list(enumerate(vectors)))
    result = nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10, max_window=16)
    assert result.window * result.reach <= 100 and result.recall >= 0.96
    assert compute_recall(result.neighbours, vectors, 10) >= 0.9


def test_ranking_accounts_for_magnitude_and_direction(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.lognormal(size=(1500, 1))
    df = embeddings(spark, list(enumerate(vectors)))
    result = nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10)
    assert compute_recall(result.neighbours, vectors, 10) >= 0.9


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [2.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [-1.0, 0.0, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), (0, [1.0, 1.0]), *enumerate(invalid_vectors, 20)]
    df = with_conflicting_columns(embeddings(spark, rows))
    actual = nearest_neighbours(df, df.where("vec_id % 20 = 0")).neighbours
    assert sorted(actual.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_returns_no_neighbours_for_empty_input_or_single_vector(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(0, [1.0])])
    for vectors, query_vectors in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        actual = nearest_neighbours(vectors, query_vectors).neighbours
        assert actual.count() == 0 and actual.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]
