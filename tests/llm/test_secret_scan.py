"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_contains, col

from casemart.llm import queries
from casemart.llm.examples.tokens import labelled_tokens
from casemart.llm.secret_scan import find_secrets, redact_secrets, train_secret_model
from tests.llm import corpora
from tests.llm.corpora import documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_TOKEN = "q7ZxK2mV9pLw4RtY8bNc3HdF"


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(labelled_tokens(spark))


def find_secrets_with_regex(text):
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def make_random_documents():
    rng = random.Random(0)
    parts = [
        "Token",
        "apikey",
        "ſecret",
        "passwd",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEFG",
        "01234567",
    ]
    parts += ["abcdef", "😀", "\n", " ", f" {RANDOM_TOKEN} "]
    sizes = [*range(200), 30_000]
    return [
        (i, "".join(rng.choices(parts, k=size))) for i, size in enumerate(sizes, 100)
    ]


def test_pattern_spans_match_regex_reference_on_edge_cases(spark, model):
    rows = corpora.make_edge_case_documents() + make_random_documents()
    scanned = find_secrets(
        corpora.with_conflicting_columns(documents(spark, rows)), model
    )
    actual = scanned.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_secrets_with_regex(row.text)
    corpora.assert_no_python_or_key_shuffle(scanned)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameNS",
        "MAXIMUM_RETRY_BACKOFF_MILLISECONDS",
        "Donaudampfschifffahrtsgesellschaft",
        "usr/lib/python3/dist-packages",
        "internationalization",
        "2031-04-17-quarterly-figures",
        "12345678901234567890123",
    ]
    scanned = find_secrets(documents(spark, list(enumerate(keys + non_secrets))), model)
    flagged = scanned.where(array_contains("secrets.kind", "random"))
    flagged = {row.text for row in flagged.collect()}
    assert flagged <= set(keys) and len(flagged) >= 297


def test_redaction_removes_exactly_the_detected_spans(spark, model):
    rows = [
        *corpora.make_edge_case_documents(),
        *make_random_documents(),
        (1, f"é token = {'ab' * 9}, {RANDOM_TOKEN}"),
    ]
    docs = find_secrets(documents(spark, rows), model).withColumn("before", col("text"))
    redacted = redact_secrets(docs, model, placeholder="█").collect()
    assert "é █, █" in [row.text for row in redacted]
    for row in redacted:
        secret_positions = {
            pos for span in row.secrets for pos in range(span.start, span.end)
        }
        if secret_positions:
            expected = "".join(
                char
                for pos, char in enumerate(row.before)
                if pos not in secret_positions
            )
            assert row.text.replace("█", "") == expected
        else:
            assert row.text == row.before


def test_sample_corpus_digests_match_and_plain_words_are_not_flagged(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    for row in queries.secret_spans(spark, sample_dir).collect():
        spans = find_secrets_with_regex(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized.count(kind) for kind in ("assign", "access", "hex")
        )
        for start, end in re.findall(r"random:(\d+):(\d+)", row.spans):
            assert not re.fullmatch(
                "[A-Z]?[a-z]+", texts[row.doc_id][int(start) : int(end)]
            )


def test_empty_tables(spark, model):
    assert find_secrets(documents(spark, []), model).count() == 0
    untrained = train_secret_model(labelled_tokens(spark, count=0))
    assert (
        find_secrets(documents(spark, [(1, RANDOM_TOKEN)]), untrained).first().secrets
        == []
    )
