"""Check that estimates and samples stay within their stated error bounds of the exact results."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

from casemart.analytics import estimates, search
from casemart.operators.star import StarSchema
from casemart.queries import mining, quality
from casemart.schema import FREE_TEXT_COLUMNS, SOURCE_COLUMNS
from casemart.sources.dataset import read_published_star
from tests.support import (
    run_reference_query,
    make_df,
    group_rows,
    rows_of,
    make_table_df,
)


def assert_near_distinct_count(estimate: int, values) -> None:
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= (0.05 * exact if exact > 100 else 0)


def test_distinct_counts_by_type(result_of, data_dir):
    cases = rows_of(run_reference_query(data_dir, "trusted_layer"))
    by_type = group_rows(cases, lambda row: row.tipo_manifestacao) | {None: cases}
    result = result_of(mining.approx_kpis_by_type, data_dir)
    assert Counter(row[:2] for row in result) == Counter(
        (k, len(v)) for k, v in by_type.items()
    )
    for row in result:
        selected = by_type[row.selected_type]
        assert_near_distinct_count(row.cases, (case.case_id for case in selected))
        assert_near_distinct_count(row.agencies, (case.nome_orgao for case in selected))
        assert_near_distinct_count(row.subjects, (case.assunto for case in selected))


def assert_frequency_estimates(reported, subjects) -> None:
    exact = Counter(subject for subject in subjects if subject is not None)
    total = exact.total()
    assert {s for s in exact if exact[s] >= 0.002 * total} <= {
        row.assunto for row in reported
    }
    for row in reported:
        assert row.total == total and exact[row.assunto] >= 0.0015 * total
        assert abs(row.estimated_cases - exact[row.assunto]) <= 0.0005 * total


def test_frequent_subjects(result_of, data_dir):
    subjects = run_reference_query(data_dir, "published_cases")["assunto"].to_pylist()
    assert_frequency_estimates(
        result_of(mining.approx_frequent_subjects, data_dir), subjects
    )


def test_frequent_subjects_when_long_tail_exceeds_sketch_capacity(spark):
    subjects = [f"único {n}" for n in range(298_951)] + [""] * 600 + ["quase"] * 449
    random.Random(1).shuffle(subjects)
    cases = make_df(
        spark, [(subject,) for subject in subjects], "assunto string"
    ).coalesce(2)
    assert_frequency_estimates(rows_of(estimates.frequent_subjects(cases)), subjects)


def test_length_quantiles(result_of, data_dir):
    lengths_by_group = defaultdict(list)
    for case in run_reference_query(data_dir, "trusted_layer").to_pylist():
        for column in FREE_TEXT_COLUMNS:
            if case[column] is not None:
                lengths_by_group[case["tipo_manifestacao"], column].append(
                    len(case[column])
                )
    result = result_of(mining.approx_text_length_quantiles, data_dir)
    assert len(result) == len(lengths_by_group)
    for row in result:
        lengths = lengths_by_group[row[:2]]
        assert (row.texts, row.max_length) == (len(lengths), max(lengths))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in lengths
            assert sum(length <= value for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)
            assert sum(length < value for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)


def test_rolling_subjects(result_of, data_dir):
    cases = [
        row
        for row in rows_of(run_reference_query(data_dir, "published_cases"))
        if row.ingested_at
    ]
    by_day = group_rows(cases, lambda row: row.ingested_at.date())
    result = result_of(mining.approx_rolling_subjects, data_dir)
    assert [row[:2] for row in result] == sorted(
        (day, len(by_day[day])) for day in by_day
    )
    for row in result:
        window = [
            case
            for n in range(30)
            for case in by_day.get(row.load_day - timedelta(n), [])
        ]
        assert_near_distinct_count(
            row.subjects_day, (case.assunto for case in by_day[row.load_day])
        )
        assert_near_distinct_count(row.subjects_30d, (case.assunto for case in window))


def test_sample_is_stratified_by_type_without_replacement(result_of, data_dir):
    strata = group_rows(
        rows_of(run_reference_query(data_dir, "published_cases")),
        lambda r: r.tipo_manifestacao,
    )
    samples = group_rows(
        result_of(mining.review_sample, data_dir), lambda r: r.tipo_manifestacao
    )
    assert samples.keys() == strata.keys()
    for case_type, sample in samples.items():
        stratum = strata[case_type]
        assert [row.position for row in sample] == list(
            range(1, min(len(stratum), 200) + 1)
        )
        assert {row.type_cases for row in sample} == {len(stratum)}
        pair_counts = Counter((row.nome_orgao, row.assunto) for row in sample)
        assert pair_counts <= Counter((row.nome_orgao, row.assunto) for row in stratum)
        agency_counts = Counter(row.nome_orgao for row in sample)
        for agency, case_count in Counter(row.nome_orgao for row in stratum).items():
            assert (
                abs(agency_counts[agency] / len(sample) - case_count / len(stratum))
                <= 0.15
            )


def test_sampling_is_unbiased_for_duplicates_and_deterministic_per_seed(spark, odd_dir):
    subjects = ["copy"] * 6000 + [f"pair {n}" for n in range(1500)] * 2
    subjects += [f"single {n}" for n in range(3000)]
    fact = make_table_df(
        spark, "pub_fato", [(1, 3, 1, 1, subject, 1) for subject in subjects]
    )
    dimensions = read_published_star(spark, odd_dir).dimensions

    def draw_sample(df, seed):
        return rows_of(search.sample_per_type(StarSchema(df, dimensions), 1000, seed))

    sample = draw_sample(fact, seed=1)
    prefix_counts = Counter(row.assunto[:4] for row in sample)
    assert (
        abs(prefix_counts["copy"] - 500) < 60 and abs(prefix_counts["pair"] - 250) < 55
    )
    assert (
        draw_sample(fact.repartition(7), seed=1) == sample != draw_sample(fact, seed=2)
    )


def compute_expected_report(
    rows: list[dict], columns: list[str], timestamp: str
) -> tuple:
    def count_values(column):
        counts = Counter("nan" if row[column] is None else row[column] for row in rows)
        return dict(sorted(counts.items(), key=lambda item: (-item[1], item[0])))

    null_counts = {name: sum(row[name] is None for row in rows) for name in columns}
    report = {
        "timestamp": timestamp,
        "total_rows": len(rows),
        "total_columns": len(columns),
        "columns": columns,
        "null_counts": null_counts,
        "tipo_manifestacao_dist": count_values("tipo_manifestacao"),
        "safety_prompt_dist": count_values("prompt_safety_issues_clean"),
    }
    flagged = sum(row["prompt_safety_issues_clean"] != "none" for row in rows)
    return (
        len(rows),
        sum(null_counts[name] for name in SOURCE_COLUMNS),
        flagged,
        json.dumps(report),
    )


def respaced(row: tuple) -> tuple:
    return (*row[:-1], json.dumps(json.loads(row[-1])))


def test_quality_reports_match_expected_json(result_of, data_dir):
    raw = run_reference_query(data_dir, "raw_layer")
    loads = group_rows(
        raw.to_pylist(), lambda row: (row["_source_file"], row["_ingested_at"])
    )
    reports = result_of(quality.load_quality_reports, data_dir)
    assert list(map(respaced, reports)) == sorted(
        (*load, *compute_expected_report(rows, raw.column_names, load[1]))
        for load, rows in loads.items()
    )
    assert not reports or any("ç" in row.report_json for row in reports)

    (overall_report,) = result_of(quality.report_to_json, data_dir)
    timestamp = "2026-06-01T03:00:00.250000+00:00"
    assert respaced(overall_report) == compute_expected_report(
        raw.to_pylist(), raw.column_names, timestamp
    )
