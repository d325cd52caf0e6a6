import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, exists, when

from casemart.llm import queries
from casemart.llm.block_max import build_index, search
from casemart.llm.logistic import Sparse
from casemart.llm.tables import read_corpus_table
from casemart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm import corpora
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    apply_random_edits,
    random_prose,
)
from tests.support import make_df

# Insults made up for the tests.
INSULTS = ["grobnik", "zarfling", "quexdolt"]


def to_sparse(dense):
    rows, columns = np.nonzero(dense)
    return Sparse(rows, columns, dense[rows, columns], dense.shape)


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    label_rows = [(i, int(i % 5 == 0)) for i in range(100, 400)]
    texts = [
        (i, " ".join([random_prose(rng, 60), *rng.choices(INSULTS, k=2 * toxic)]))
        for i, toxic in label_rows
    ]
    docs = corpora.with_conflicting_columns(
        documents(spark, texts + corpora.make_edge_case_documents())
    )
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (7, 0),
        (7, 0),
        (9, None),
        (None, 1),
        (100, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        docs, labels(spark, label_rows + edge_case_labels), max_examples=250
    )


@pytest.mark.parametrize("block_size", [1, 7, 128])
def test_index_search_matches_brute_force_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    mask = rng.random((2, 300, 40)) < 0.05
    vectors, query_vectors = mask * rng.integers(1, 4, mask.shape)
    indices, scores = search(
        build_index(to_sparse(vectors / 1), block_size),
        to_sparse(query_vectors / 1),
        20,
    )
    dot_products = query_vectors @ vectors.T
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :20]
    assert (scores == np.take_along_axis(dot_products, top_k, axis=1)).all()
    assert (indices == np.where(scores > 0, top_k, -1)).all()


def test_index_size_scales_with_postings_not_terms_times_blocks():
    indices = np.arange(2000)
    index = build_index(
        Sparse(indices, indices, np.ones(2000), (2000, 2000)), block_size=4
    )
    assert sum(array.size for array in index) < 10 * len(indices)


def test_edge_cases_are_not_flagged_and_insults_are_detected_at_any_position(
    spark, model
):
    long_insult = "and so on " * 20_000 + "Zarfling!"
    rows = [
        *corpora.make_edge_case_documents(),
        (None, "you GROBNIKS"),
        (30, long_insult),
        (30, long_insult),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    scored = score_toxicity(docs, model).collect()
    assert sorted(len(row.text) for row in scored if row.predicted) == [
        12,
        *[len(long_insult)] * 2,
    ]
    for row in scored:
        assert 0 < row.score < 1
        assert (
            sum(neighbour.toxic for neighbour in row.evidence)
            >= model.neighbours * row.predicted
        )
        assert all(
            neighbour.toxic == (neighbour.doc_id % 5 == 0) for neighbour in row.evidence
        )
        assert row.text or not row.evidence
        assert row.evidence == sorted(
            row.evidence, key=lambda n: (-n.similarity, n.doc_id)
        )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and collect_row_counts(
        filtered_df, "score"
    ) == {("score",): len(rows) - 3}
    assert len(model.ids) <= 250


def test_incidental_mention_is_not_flagged_when_labelled_non_toxic(spark):
    rng = random.Random(0)

    def make_text(is_toxic):
        suffix = rng.choice(["", "s", "ish", "ery"])
        return f"{random_prose(rng, 30 if is_toxic else 900)} {INSULTS[0]}{suffix}"

    texts = [
        (i, make_text(i % 2) if i < 80 else random_prose(rng, 200)) for i in range(400)
    ]
    labels_df = labels(spark, [(i, int(i < 80 and i % 2)) for i in range(400)])
    model = train_toxicity_model(documents(spark, texts), labels_df)
    assert len(model.terms) == 1
    test_df = documents(spark, [(i, make_text(i % 2)) for i in range(20)])
    assert all(
        row.predicted == row.doc_id % 2
        for row in score_toxicity(test_df, model).collect()
    )


def test_all_discriminative_terms_are_used_regardless_of_count(spark):
    rng = random.Random(0)
    # Synthetic insults: each has a unique stem and appears in 20 of the toxic documents.
    insults = [f"z{number:03x}" for number in range(2500)]
    doc_parts = [[random_prose(rng, 20)] for _ in range(1000)]
    for insult in insults:
        for parts in rng.sample(doc_parts[:200], 20):
            parts.insert(rng.randint(0, len(parts)), insult)
    docs = documents(spark, list(enumerate(map(" ".join, doc_parts))))
    model = train_toxicity_model(
        docs, labels(spark, [(i, int(i < 200)) for i in range(1000)])
    )
    scored = score_toxicity(documents(spark, list(enumerate(insults))), model)
    assert scored.where(
        exists("evidence", lambda neighbour: neighbour["toxic"])
    ).count() == len(insults)


def test_near_duplicates_of_long_toxic_text_count_once_in_term_selection(spark):
    rng = random.Random(0)
    long_text = random_prose(rng, 4000, vocabulary=50_000)

    def make_text(i):
        return " ".join(
            [random_prose(rng, 60), *rng.choices(INSULTS, k=2 * (i % 5 == 0))]
        )

    texts = [(i, make_text(i)) for i in range(400)]
    texts += [
        (i, f"{apply_random_edits(rng, long_text, 40)} {INSULTS[0]}")
        for i in range(400, 600)
    ]
    labels_df = labels(spark, [(i, int(i % 5 == 0 or i >= 400)) for i in range(600)])
    model = train_toxicity_model(documents(spark, texts), labels_df)
    assert len(model.terms) == len(INSULTS) and len(model.ids) == len(texts)
    test_rows = [(i, make_text(i)) for i in range(100)] + [
        (100, f"{long_text} {INSULTS[0]}"),
        (101, long_text),
    ]
    scored = score_toxicity(documents(spark, test_rows), model).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scored)


def test_rare_insults_are_detected_with_large_training_set(spark):
    rng = random.Random(0)
    # Synthetic insults: each appears in 10 of the 2,200 toxic examples.
    rare_insults = [f"z{number:03x}" for number in range(20)]
    suffixes = rare_insults * 10 + rng.choices(INSULTS, k=2000) + [""] * 17_800
    docs = documents(
        spark,
        [(i, f"{random_prose(rng, 12)} {word}") for i, word in enumerate(suffixes)],
    )
    labels_df = docs.select("doc_id", (col("doc_id") < 2200).alias("toxic"))
    test_df = documents(
        spark,
        [(i, f"{random_prose(rng, 12)} {word}") for i, word in enumerate(rare_insults)],
    )
    scored = score_toxicity(test_df, train_toxicity_model(docs, labels_df))
    assert scored.where("predicted = 1").count() == len(rare_insults)


def test_held_out_metrics_on_sample_corpus(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir)
    rows = scores.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.6
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.03
    brier_score = np.mean([(row.score - row.toxic) ** 2 for row in held_out])
    assert brier_score < np.var([row.toxic for row in held_out]) / 2


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first, second = (
        queries.toxicity_scores(spark, d) for d in (sample_dir, str(tmp_path))
    )
    assert collect_row_counts(first, "doc_id", "score") == collect_row_counts(
        second, "doc_id", "score"
    )


def test_empty_tables(spark):
    untrained = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), untrained).count() == 0
    assert (
        score_toxicity(documents(spark, [(1, "grobnik")]), untrained).first().score == 0
    )
