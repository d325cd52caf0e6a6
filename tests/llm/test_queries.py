"""Compare query results on the sample corpus with their reference SQL, where available."""

import json

import duckdb
import pytest

from casemart.llm import queries


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "substring_dedup", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(queries.equivalent_sql(name)).to_arrow_table().to_pylist()
    actual = getattr(queries, name)(spark, sample_dir).toArrow().to_pylist()
    assert sorted(map(json.dumps, actual)) == sorted(map(json.dumps, expected))
