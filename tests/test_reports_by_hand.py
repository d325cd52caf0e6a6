"""Report tests on small synthetic datasets with hand-calculated expected values."""

from datetime import date

import pytest

from casemart.queries import quality, reporting
from tests.support import assert_same_rows, make_raw_case, rows_of, utc, write_dataset

DAYS = ["2025-01-01", "2025-01-29", "2025-02-10", "2025-04-01"]


@pytest.fixture(scope="module")
def star_dir(tmp_path_factory) -> str:
    timestamps = [utc(day) for day in DAYS]
    # (agency key, day index, subject, case count)
    cases = [(1, 0, "luz", 2), (1, 1, "luz", 5), (2, 1, "gás", 4), (1, 2, "gás", 6)]
    cases += [(2, 2, "luz", 6), (1, 3, "luz", 1), (None, None, None, 1)]
    tables = {
        "pub_fato": [
            (1, agency, 1, day, subject, 1)
            for agency, day, subject, n in cases
            for _ in range(n)
        ],
        "pub_dim_tipo": [(1, "Elogio")],
        "pub_dim_orgao": [(1, "A"), (2, "B")],
        "pub_dim_safety": [(1, "none", "none")],
        "pub_dim_tempo": [
            (time_key, ts, ts.year, ts.month, ts.day, ts.isoweekday() % 7 + 1)
            for time_key, ts in enumerate(timestamps)
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("star"), tables)


@pytest.fixture(scope="module")
def loads_dir(tmp_path_factory) -> str:
    # (source file, day index, [(case number, case type), ...])
    loads = [
        ("a.csv", 0, [(1, "x"), (1, "x"), (2, "x"), (3, "y")]),
        ("a.csv", 1, [(1, "x"), (2, "z"), (4, "y"), (5, "y")]),
        ("b.csv", 1, [(6, "z")]),
    ]
    rows = [
        make_raw_case(
            number,
            tipo_manifestacao=case_type,
            _source_file=file,
            _ingested_at=stamp(day),
        )
        for file, day, cases in loads
        for number, case_type in cases
    ]
    return write_dataset(tmp_path_factory.mktemp("loads"), {"raw_cases": rows})


def stamp(day_index: int) -> str:
    return f"{DAYS[day_index]}T00:00:00+00:00"


def test_volume_spikes_exceed_trailing_four_week_baseline(spark, star_dir):
    # A 28-day window with all n cases on one day has mean n / 28 and stddev n * sqrt(27) / 28.
    jan_29, feb_10 = map(date.fromisoformat, DAYS[1:3])
    spikes = [("A", jan_29, 5, 2), ("A", feb_10, 6, 5), ("B", feb_10, 6, 4)]
    expected = [(*spike, n / 28, n * 27**0.5 / 28) for *spike, n in spikes]
    assert_same_rows(rows_of(reporting.daily_volume_spikes(spark, star_dir)), expected)


def test_rising_subjects_compare_against_previous_calendar_month(spark, star_dir):
    assert rows_of(reporting.rising_subjects(spark, star_dir)) == [
        (date(2025, 2, 1), 1, "gás", 6, 4, 2),
        (date(2025, 4, 1), 1, "luz", 1, 0, 1),
    ]


def test_monthly_trend_skips_empty_months_and_ranks_ties_equally(spark, star_dir):
    expected = [
        ("A", date(2025, 1, 1), 7, 0, None, 7, 1),
        ("A", date(2025, 2, 1), 6, 7, -100 / 7, 13, 1),
        ("A", date(2025, 4, 1), 1, 0, None, 14, 1),
        ("B", date(2025, 1, 1), 4, 0, None, 4, 2),
        ("B", date(2025, 2, 1), 6, 4, 50.0, 10, 1),
    ]
    assert_same_rows(rows_of(reporting.agency_monthly_trend(spark, star_dir)), expected)


def test_calendar_rollup_counts_null_time_key_at_every_level(spark, star_dir):
    null_time_group = (None, None, None, None, 1, 0, 0)
    assert rows_of(reporting.calendar_rollup(spark, star_dir)) == [
        ("all", None, None, None, None, 25, 4, 2),
        ("day", *null_time_group),
        ("day", 2025, 1, 1, None, 2, 1, 1),
        ("day", 2025, 1, 29, None, 9, 1, 2),
        ("day", 2025, 2, 10, None, 12, 1, 2),
        ("day", 2025, 4, 1, None, 1, 1, 1),
        ("month", *null_time_group),
        ("month", 2025, 1, None, None, 11, 2, 2),
        ("month", 2025, 2, None, None, 12, 1, 2),
        ("month", 2025, 4, None, None, 1, 1, 1),
        ("weekday", *null_time_group),
        ("weekday", None, None, None, 2, 12, 1, 2),
        ("weekday", None, None, None, 3, 1, 1, 1),
        ("weekday", None, None, None, 4, 11, 2, 2),
        ("year", *null_time_group),
        ("year", 2025, None, None, None, 24, 4, 2),
    ]


def test_cube_distinguishes_null_agencies_from_subtotals(spark, star_dir):
    by_agency = [(0, None, 1, 0), (0, "A", 14, 2), (0, "B", 10, 2), (2, None, 25, 2)]
    expected = [
        (
            type_bit + agency_bit + label_bit,
            case_type,
            agency,
            label,
            case_count,
            subject_count,
        )
        for type_bit, case_type in ((0, "Elogio"), (4, None))
        for agency_bit, agency, case_count, subject_count in by_agency
        for label_bit, label in ((0, "none"), (1, None))
    ]
    assert_same_rows(
        rows_of(reporting.type_agency_safety_cube(spark, star_dir)), expected
    )


def test_loads_with_same_timestamp_share_drift_baseline(spark, loads_dir):
    expected = [
        ("a.csv", utc(DAYS[0]), 4, 0, None),
        ("a.csv", utc(DAYS[1]), 4, 4, (0.5 + 0.25 + 0.25) / 2),
        ("b.csv", utc(DAYS[1]), 1, 4, 1.0),
    ]
    assert_same_rows(rows_of(quality.type_mix_drift(spark, loads_dir)), expected)


def test_reload_diff_counts_added_removed_changed_and_unchanged_cases(spark, loads_dir):
    expected = [("a.csv", utc(DAYS[1]), utc(DAYS[0]), 2, 1, 1, 1)]
    assert rows_of(quality.reload_diff(spark, loads_dir)) == expected


def test_repeated_row_counts_as_new_only_in_its_first_load(spark, loads_dir):
    assert rows_of(quality.repeated_rows_audit(spark, loads_dir)) == [
        ("a.csv", stamp(0), 4, 2, 2),
        ("a.csv", stamp(1), 4, 3, 1),
        ("b.csv", stamp(1), 1, 1, 0),
    ]
