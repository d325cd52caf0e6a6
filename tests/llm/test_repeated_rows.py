"""A duplicate row (same id and text) can make up a third of a corpus without causing task skew."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from casemart.llm import exchange
from casemart.llm.exchange import Chunks, ExchangeLayout, ExchangeStep
from casemart.llm.jaccard_join import jaccard_components
from casemart.llm.source_mixing import cyclic_weights, mix_sources
from casemart.llm.substring_dedup import remove_duplicate_spans
from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.corpora import collect_row_counts, documents, random_prose

LAYOUT = ExchangeLayout(chunk_bytes=4000)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    unique_rows = [(i, random_prose(rng, 30)) for i in range(400)]
    return unique_rows + [(None, unique_rows[7][1])] * 200


def test_duplicate_rows_are_distributed_across_chunks(spark, rows):
    def emit_no_cells(docs):
        empty = docs["to"].to_numpy()[:0]
        return exchange.pack_cells(docs, keys=(empty, empty))

    chunks = Chunks(documents(spark, rows), LAYOUT)
    replies = chunks.ask(
        ExchangeStep(emit_no_cells, ["keys"]),
        ExchangeStep(lambda cells: cells, ["keys"]),
    )
    counts_df = chunks.read(
        replies, lambda docs, _: pa.table({"n": [len(docs)]}), "n bigint"
    )
    sizes = [row.n for row in counts_df.collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 50


def test_substring_and_jaccard_dedup_match_brute_force(spark, rows):
    docs = documents(spark, rows)
    deduplicated = test_substring_dedup.outcome(
        remove_duplicate_spans(docs, layout=LAYOUT)
    )
    assert Counter(deduplicated) == Counter(
        test_substring_dedup.brute_force_dedup(rows, 13)
    )
    components = jaccard_components(docs, layout=LAYOUT)
    assert collect_row_counts(components, "*") == Counter(
        test_jaccard_join.brute_force_components(rows, 5, 80)
    )


def test_source_mixing_distributes_duplicate_rows_across_tasks(many_tasks, rows):
    mix = mix_sources(documents(many_tasks, rows), cyclic_weights, block_tokens=64)
    sampled_df = replace(mix, lane_tokens=200).documents()
    actual = sampled_df.select(
        "doc_id", "text", spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert max(Counter(row.task for row in actual if row.doc_id is None).values()) < 100
