"""Compare the scalar column functions with plain Python on handpicked and random strings."""

import random
import re
import sys
import unicodedata
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col

from casemart.functions import instants, text
from casemart.functions.folding import fold, contains_normalized
from tests.support import make_df, get_executed_plan, utc

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]


def evaluate(spark, column_fn, values, dtype="string"):
    df = make_df(spark, list(enumerate(values)), f"n int, value {dtype}")
    result = df.select("n", column_fn(col("value")).alias("result")).toArrow()
    return result.sort_by("n")["result"].to_pylist()


def random_texts(alphabet, count=2000, longest=9):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(longest))) for _ in range(count)
    ]


def folded(value):
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).lower()


@pytest.mark.parametrize(
    ("rule", "in_python"),
    [
        (text.strip_whitespace, str.strip),
        (text.collapse_whitespace, lambda value: re.sub(r"\s+", " ", value)),
        (text.tidy_whitespace, lambda value: " ".join(value.split())),
        (text.is_blank, lambda value: not value.strip()),
    ],
)
def test_whitespace_functions_handle_all_29_characters(spark, rule, in_python):
    assert len(WHITESPACE_CHARS) == 29
    values = random_texts([*WHITESPACE_CHARS, *"     aaaaébc😀€ãÂ\u200b\ufeff\u180e"])
    values += ["a" + " " * 200_000 + "b", *(f"a{space}b" for space in WHITESPACE_CHARS)]
    assert evaluate(spark, rule, [None, *values]) == [None, *map(in_python, values)]


def test_sentence_case_uses_full_unicode_mappings(spark):
    values = ["acesso À INFORMAÇÃO", "1-URGENT", *random_texts("aÇ 1ßǆǄİIΣﬁŉᾳ😀'")]
    expected = [value.capitalize() for value in values]
    assert evaluate(spark, text.sentence_case, [None, *values]) == [None, *expected]


def test_safety_labels(spark):
    empty_values = (None, "", "  ", "[]", "[ ]", "['']", " nan ", "\u2003nan\x1f")
    labels = dict.fromkeys(empty_values, "none") | {
        "['nan']": "nan",
        "NaN": "NaN",
        '["pii"]': "pii",
        "['hate', 'pii']": "hate, pii",
        "['pii','hate']": "pii,hate",
        "d'água": "dágua",
        "a[b]c": "abc",
        '\t["x"]\xa0': "x",
    }
    assert evaluate(spark, text.safety_label, labels) == list(labels.values())


def test_label_issues_ignore_case_whitespace_and_duplicates(spark):
    issues = {None: [], "none": [], " , None": [], "Hate, PII,pii\x1f": ["hate", "pii"]}
    assert evaluate(spark, text.label_issues, issues) == list(issues.values())


def test_thousands_are_separated_by_dots(spark):
    formatted = {
        0: "0",
        999: "999",
        8203: "8.203",
        2**62 + 1: "4.611.686.018.427.387.905",
    }
    assert evaluate(spark, text.format_thousands, formatted, "bigint") == list(
        formatted.values()
    )


def test_only_complete_valid_timestamps_are_parsed(spark):
    malformed = ("bad", "2026-05-07", "2026-05-07T04:31:31", " 2026-05-07T04:31:31Z")
    out_of_range = (
        "2026-02-29T00:00:00Z",
        "2026-05-07T04:31:60Z",
        "0000-01-01T00:00:00Z",
    )
    timestamps = dict.fromkeys(malformed + out_of_range) | {
        "2026-05-07T04:31:31.426379+00:00": utc("2026-05-07T04:31:31.426379"),
        "2026-05-09T23:30:00.5-03:00": utc("2026-05-10T02:30:00.500"),
    }
    assert evaluate(spark, instants.parse_stamp, timestamps) == list(
        timestamps.values()
    )


def test_timestamps_and_calendar_fields_use_utc_across_dst_transition(spark):
    times = [utc("2025-11-01T22:00:00") + n * timedelta(minutes=50) for n in range(40)]
    times += [utc("1969-12-31T23:59:59.999999"), utc("2026-05-31T21:12:59.612200")]

    def extract_calendar_fields(timestamp):
        return array(*instants.calendar_fields(timestamp).values())

    formatted = evaluate(spark, instants.format_stamp, times, "timestamp_ltz")
    assert (
        formatted
        == [ts.isoformat() for ts in times]
        == [instants.get_run_timestamp(ts) for ts in times]
    )
    assert evaluate(spark, extract_calendar_fields, times, "timestamp_ltz") == [
        [ts.year, ts.month, ts.day, ts.isoweekday() % 7 + 1] for ts in times
    ]


def test_run_timestamp_is_converted_to_utc_and_requires_time_zone():
    brasilia = timezone(timedelta(hours=-3))
    assert (
        instants.get_run_timestamp(datetime(2026, 1, 1, tzinfo=brasilia))
        == "2026-01-01T03:00:00+00:00"
    )
    with pytest.raises(ValueError, match="time zone"):
        instants.get_run_timestamp(datetime(2026, 1, 1))


FOLDING_PIECES = [
    *"aAáÂçcCkKİi  \n\xa0.*\\ßΣσ한",
    "K",
    "\u0301",
    "\u0327",
    "\ufe0f",
    "ः",
]


def test_fold_strips_diacritics_and_lowercases(spark):
    values = random_texts(FOLDING_PIECES)
    assert evaluate(spark, fold, [None, *values]) == [None, *map(folded, values)]


@pytest.mark.parametrize("term", ["ÇA", " a\tk ", "i.", "\\", "", "ß a", "하", "aς"])
def test_search_normalizes_both_term_and_text(spark, term):
    values = random_texts(FOLDING_PIECES, count=5000, longest=14)
    expected = [
        " ".join(folded(term).split()) in " ".join(folded(value).split())
        for value in values
    ]
    assert any(expected)
    assert evaluate(
        spark, lambda value: contains_normalized(value, term), [None, *values]
    ) == [False, *expected]


def test_search_for_latin_term_avoids_python_udf(spark):
    result_df = spark.range(3).select(
        contains_normalized(col("id").cast("string"), "Caixa d'água")
    )
    assert "Python" not in get_executed_plan(result_df)
