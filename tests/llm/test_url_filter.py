"""All URLs in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import avg, col

from casemart.llm import queries
from casemart.llm.examples.urls import labelled_urls
from casemart.llm.frames import literal_table
from casemart.llm.url_filter import UrlRule, filter_urls, train_url_model
from tests.llm import corpora
from tests.support import make_df


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(labelled_urls(spark))


def pages(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string").repartition(2)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    long_path = "/es/" + "a/b" * 30_000
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.org/es/1": ("", "", None),
        "http://example.org": ("example.org", "", None),
        "http://example.org?x=/es/": ("example.org", "", None),
        "http://WWW.Éxample.ORG/ES/#a?b": ("www.Éxample.org", "/ES/", "org/"),
        "http://a.b.example.org/es/x?y": (
            "a.b.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "x?://com/de/\n://b": ("com", "/de/\n://b", "com/de/"),
        "http://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/"),
        f"http://example.org{long_path}": ("example.org", long_path, "example.org/es/"),
    }
    duplicated_df = corpora.with_conflicting_columns(pages(spark, [*expected] * 2))
    result = filter_urls(duplicated_df, model, queries.URL_RULES)
    rows = result.collect()
    assert len(rows) == 2 * len(expected)
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == expected
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert all(row.verdict == verdicts.get(row.rule, "allow") for row in rows)
    corpora.assert_no_python_or_key_shuffle(result)


def test_first_rule_takes_precedence_when_lengths_tie(spark, model):
    rules = [UrlRule("block", "a.test", "/"), UrlRule("allow", "test", "/ab")]
    assert (
        filter_urls(pages(spark, ["http://a.test/ab"]), model, rules).first().verdict
        == "block"
    )


def test_accuracy_on_held_out_urls(spark, model):
    test_df = labelled_urls(spark, seed=1).subtract(labelled_urls(spark))
    is_correct = (col("verdict") == "block") == col("blocked")
    assert (
        filter_urls(test_df, model).agg(avg(is_correct.cast("int"))).first()[0] > 0.96
    )


def test_unseen_hosts_have_low_block_probability(spark, model):
    urls = [
        "en.lexipedia.org/wiki/Spark",
        "codehub.dev/a/b",
        "qzkw.ru/a",
        "x.io/",
        "muni.gov.ar/",
    ]
    result = filter_urls(pages(spark, [f"https://{url}" for url in urls]), model)
    assert max(row.block_probability for row in result.collect()) < 0.3


def test_model_learns_from_custom_training_data(spark):
    rows = [
        (f"http://{('otter', 'zebra')[i % 2]}{i}.test/", i % 2 == 1) for i in range(18)
    ]
    rows += [(None, True), ("x", None)]
    custom_model = train_url_model(
        literal_table(spark, rows, "url string, blocked boolean")
    )
    result = filter_urls(
        pages(spark, ["a://my-zebra.test", "a://otters"]), custom_model
    )
    verdicts = dict(result.select("host", "verdict").collect())
    assert verdicts == {"my-zebra.test": "block", "otters": "allow"}


def test_sample_pages_without_matching_rule_are_classified_by_host(spark, sample_dir):
    should_block = col("host").rlike("casino|bets|pills|adult|spam|ads-")
    unmatched_df = queries.url_verdicts(spark, sample_dir).where("rule IS NULL")
    assert unmatched_df.where((col("verdict") == "block") != should_block).isEmpty()


def test_empty_tables(spark):
    untrained = train_url_model(labelled_urls(spark, count=0))
    assert (
        filter_urls(pages(spark, ["http://a.test/"]), untrained).first().verdict
        == "allow"
    )
    assert filter_urls(pages(spark, []), untrained).count() == 0
