"""Validate models against brute-force results, held-out rows and synthetic texts with known structure."""

import json
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, split, when

from casemart.functions.folding import fold_text
from casemart.learning import classifier, clusters, topics
from casemart.operators.star import StarSchema
from casemart.queries import mining
from casemart.schema import CASE_TYPES
from casemart.sources.dataset import read_published_star
from tests.support import (
    assert_same_rows,
    make_raw_case,
    run_reference_query,
    group_rows,
    rows_of,
    make_table_df,
)


def within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    prefix_len = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        len(b) - len(a) <= 1
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def test_agency_name_groups_match_brute_force(result_of, data_dir):
    case_counts = Counter(
        filter(
            None,
            run_reference_query(data_dir, "trusted_layer")["nome_orgao"].to_pylist(),
        )
    )
    normalized = {name: fold_text(name) for name in case_counts}
    groups = {name: {name} for name in case_counts}
    for a, b in combinations(case_counts, 2):
        if within_one_edit(normalized[a], normalized[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))

    def summarize_group(group):
        return (
            max(sorted(group), key=case_counts.get),
            len(group),
            sum(map(case_counts.get, group)),
        )

    expected = sorted(
        (name, case_counts[name], *summarize_group(groups[name]))
        for name in case_counts
    )
    assert result_of(mining.agency_name_groups, data_dir) == expected

    merged = sorted(
        {row[2:] for row in expected}, key=lambda group: (-group[2], group[0])
    )
    assert result_of(mining.top_agencies_across_spellings, data_dir) == [
        (position, name, total, spelling_count, total - case_counts[name])
        for position, (name, spelling_count, total) in enumerate(merged[:10], 1)
    ]


def test_forecast_matches_least_squares_fit(result_of, data_dir):
    cases = rows_of(run_reference_query(data_dir, "published_cases"))
    valid_cases = [
        row for row in cases if row.nome_orgao is not None and row.ingested_at
    ]
    dates = sorted({row.ingested_at.date() for row in valid_cases})
    expected = []
    for agency, agency_cases in group_rows(
        valid_cases, lambda row: row.nome_orgao
    ).items():
        history_days = (dates[-1] - dates[0]).days + 1
        days = np.arange(history_days + 28)
        design_matrix = np.column_stack([np.eye(7)[days % 7], days])
        case_days = [(row.ingested_at.date() - dates[0]).days for row in agency_cases]
        counts = np.bincount(case_days, minlength=history_days)
        fitted = (
            design_matrix @ np.linalg.lstsq(design_matrix[:history_days], counts)[0]
        )
        expected += [
            (
                agency,
                dates[0] + timedelta(day),
                float(fitted[day]) * (fitted[day] >= 1e-6),
            )
            for day in range(history_days, history_days + 28)
            if len(agency_cases) >= 20
        ]
    assert_same_rows(result_of(mining.agency_volume_forecast, data_dir), expected)


def test_each_agency_is_assigned_to_nearest_centroid(result_of, data_dir):
    cases = rows_of(run_reference_query(data_dir, "published_cases"))
    valid_cases = [
        r
        for r in cases
        if r.nome_orgao is not None and r.tipo_manifestacao in CASE_TYPES
    ]
    by_agency = {
        k: v
        for k, v in group_rows(valid_cases, lambda row: row.nome_orgao).items()
        if len(v) >= 20
    }
    result = result_of(mining.agency_profile_clusters, data_dir)
    assert [row[:2] for row in result] == sorted(
        (name, len(rows)) for name, rows in by_agency.items()
    )
    if not result:
        return

    agency_types = [
        [case.tipo_manifestacao for case in by_agency[row.nome_orgao]] for row in result
    ]
    profiles = np.array(
        [
            [types.count(name) / len(types) for name in CASE_TYPES]
            for types in agency_types
        ]
    )
    cluster_ids, distances = np.array([row[2:] for row in result]).T
    assert set(cluster_ids) == {1, 2, 3, 4}
    centroids = np.array(
        [profiles[cluster_ids == n].mean(axis=0) for n in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.array_equal(centroid_distances.argmin(axis=1) + 1, cluster_ids)
    assert np.allclose(centroid_distances.min(axis=1), distances, atol=1e-3)
    assert np.sum(distances**2) <= 0.7 * np.sum((profiles - profiles.mean(axis=0)) ** 2)


@pytest.mark.parametrize("profiles", [1, 4, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, odd_dir, profiles):
    rows = [(1 + agency % profiles, agency, 1, 1, None, 1) for agency in range(12)] * 20
    star = StarSchema(
        make_table_df(spark, "pub_fato", rows),
        read_published_star(spark, odd_dir).dimensions,
    )
    cluster_ids = {row.cluster for row in rows_of(clusters.cluster_agencies(star))}
    assert cluster_ids == set(range(1, min(profiles, 4) + 1))


@pytest.mark.parametrize(
    ("query", "label", "least_gain"),
    [
        (mining.type_classifier, "tipo_manifestacao", 0.25),
        (mining.agency_router, "nome_orgao", 0.15),
    ],
)
def test_classifiers_beat_majority_baseline_on_test_set(
    result_of, data_dir, query, label, least_gain
):
    cases = rows_of(
        run_reference_query(data_dir, "trusted_layer").select(["case_id", label])
    )
    label_counts = Counter(value for _, value in cases if value)
    frequent_labels = [
        name
        for name in label_counts
        if 200 * label_counts[name] >= label_counts.total()
    ]
    classes = frequent_labels if label == "nome_orgao" else CASE_TYPES
    result = result_of(query, data_dir)
    assert [row[:3] for row in result] == [
        (
            n,
            value,
            "unlabelled" if value not in classes else "train" if n % 5 else "test",
        )
        for n, value in cases
    ]
    train_counts = Counter(row[1] for row in result if row.role == "train")
    assert {row[3] for row in result} <= train_counts.keys()
    if train_counts.total() >= 2000:
        held_out = [row for row in result if row.role == "test"]
        majority_label = max(train_counts, key=train_counts.get)
        gain = sum(
            (row[3] == row[1]) - (majority_label == row[1]) for row in held_out
        ) / len(held_out)
        assert gain >= least_gain


def test_saved_classifier_scores_new_loads(spark, tmp_path):
    texts = {"Elogio": "Parabéns à equipe", "Denúncia": "Houve fraude"}
    rows = [
        make_raw_case(n, tipo_manifestacao=key, prompt=texts[key])
        for n in range(10)
        for key in texts
    ]
    rows += [
        make_raw_case(5, tipo_manifestacao="Sugestão", prompt="Só aparece no teste")
    ]
    classifier.classify_types(make_table_df(spark, "raw_cases", rows), str(tmp_path))
    evaluation = json.loads((tmp_path / classifier.EVALUATION_FILE).read_text())
    assert evaluation == {
        "test_rows": 5,
        "accuracy": 0.8,
        "commonest_label_accuracy": 0.4,
    }

    model = classifier.TextClassifier.load(
        spark, str(tmp_path / classifier.MODEL_FOLDER)
    )
    new_rows = [
        make_raw_case(1, prompt="PARABÉNS!"),
        make_raw_case(2, assunto="fraude"),
        make_raw_case(3),
    ]
    scored = rows_of(model.predict(make_table_df(spark, "raw_cases", new_rows)))
    assert model.labels == ["Denúncia", "Elogio"]
    assert [row.predicted for row in scored[:2]] == ["Elogio", "Denúncia"]
    assert scored[0].confidence > 0.9 and scored[2].confidence == pytest.approx(0.5)


def test_classifier_trains_on_single_label_and_empty_texts(spark, tmp_path):
    rows = [
        make_raw_case(1, tipo_manifestacao="Elogio"),
        make_raw_case(2, prompt="muito " * 50_000),
    ]
    result = classifier.classify_types(
        make_table_df(spark, "raw_cases", rows), str(tmp_path)
    )
    assert [row[3:] for row in rows_of(result)] == [("Elogio", 1.0)] * 2


def test_topic_counts_include_each_case_once(result_of, data_dir):
    case_counts = Counter()
    for row in result_of(mining.case_topics, data_dir):
        assert (row.topic == topics.NO_TOPIC) == (row.topic_words is None)
        case_counts[row.tipo_manifestacao, row.nome_orgao] += row.cases
    cases = rows_of(
        run_reference_query(data_dir, "trusted_layer").select(
            ["tipo_manifestacao", "nome_orgao"]
        )
    )
    assert case_counts == Counter(cases)


def test_recovers_known_topics_within_one_agency_despite_boilerplate(spark):
    rng = random.Random(2)
    true_topics = [
        ("exame", "ubs", "vacina"),
        ("imposto", "ir", "multa"),
        ("asfalto", "br", "ponte"),
    ]
    boilerplate = "prezados senhores venho pedir ajuda desde ontem aguardo resposta obrigado".split()
    rows, expected = [], Counter()
    for _ in range(600):
        topic_words = rng.choice(true_topics)
        text = " ".join(
            rng.sample(boilerplate, 6) + rng.choices(topic_words, k=rng.randrange(2, 6))
        )
        rows.append(make_raw_case(prompt=text, nome_orgao="Órgão único"))
        expected[topic_words] += 1

    actual = Counter()
    for row in rows_of(
        topics.topic_counts(make_table_df(spark, "raw_cases", rows), topics=3)
    ):
        actual[tuple(sorted(row.topic_words.split(", ")[:3]))] += row.cases
    assert actual == expected


@pytest.mark.parametrize(
    "texts", [["é"], ["luz luz", "luz"], ["a b", "b a a", "c", "rara"]]
)
def test_every_text_with_tokens_gets_a_topic_in_small_corpus(spark, texts):
    rows = [make_raw_case(prompt=text) for text in (*texts, *texts, None, "", "123 !")]
    case_counts = Counter()
    for row in rows_of(topics.topic_counts(make_table_df(spark, "raw_cases", rows))):
        case_counts[row.topic != topics.NO_TOPIC] += row.cases
    assert case_counts == {True: 2 * len(texts), False: 3}


def test_topic_model_trains_on_all_texts_with_bounded_partition_size(spark):
    # Synthetic data: one partition with 72 MB of vectors, 90% of them from the same text.
    common, rare = (
        split(lit(" ".join(f"{a}{n}" for n in range(500))), " ") for a in "ab"
    )
    text = when(col("id") < 10_800, common).otherwise(rare)
    texts = spark.range(12_000, numPartitions=1).select(text.alias("words"))

    summary = topics.train_topic_model(texts, topics=2, seed=1).clusters.summary
    partition_counts = (
        summary.predictions.groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) <= 6_000
    assert sorted(summary.clusterSizes) == [1_200, 10_800]


def test_saved_models_score_every_record_in_new_load(result_of, data_dir, sample_dir):
    suggestions = result_of(mining.case_suggestions, data_dir)
    records = rows_of(
        run_reference_query(data_dir, "csv_scan").select(["upload_id", "record_no"])
    )
    assert [row[:2] for row in suggestions] == records
    assert all(
        row.suggested_type in CASE_TYPES and 0 <= row.confidence <= 1
        for row in suggestions
    )
    if data_dir == sample_dir:
        for label_idx, prediction_idx, margin in ((2, 4, 0.25), (3, 6, 0.15)):
            predicted_labels = {row[prediction_idx] for row in suggestions}
            eval_rows = [
                row for row in suggestions if row[label_idx] in predicted_labels
            ]
            majority_count = max(Counter(row[label_idx] for row in eval_rows).values())
            correct_count = sum(
                row[label_idx] == row[prediction_idx] for row in eval_rows
            )
            assert correct_count > majority_count + margin * len(eval_rows)
