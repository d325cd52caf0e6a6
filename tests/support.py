"""Helpers for building test datasets and comparing results."""

import math
from collections import Counter, defaultdict, namedtuple
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from casemart.operators.sizing import SMALL_TABLE_SETTING
from casemart.queries import equivalent_sql
from casemart.schema import SOURCE_COLUMNS
from casemart.sources.dataset import SCHEMAS
from casemart.sources.landing import WHOLE_FILE_SETTING

INGESTION_TIMESTAMP = "2026-05-07T04:30:00.123456+00:00"
HEADER = ",".join(SOURCE_COLUMNS)

# Disable shuffle partition coalescing and broadcasts, and read most CSV files in blocks.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    SMALL_TABLE_SETTING: -1,
    WHOLE_FILE_SETTING: 60,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def session_with_settings(spark, settings: dict):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_raw_case(case_id: int = 1, **values) -> dict:
    """Build a `raw_cases` row. Omitted source columns default to null."""
    return {
        "case_id": case_id,
        "_ingested_at": INGESTION_TIMESTAMP,
        "_source_file": "a.csv",
        **values,
    }


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build the named dataset table from dictionaries or from tuples in column order."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_dataset(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every dataset table as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python worker."""
    fields = [field.split() for field in schema.split(",")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    arrays = [
        pa.array(data, _ARROW_TYPES[dtype]) for (_, dtype), data in zip(fields, columns)
    ]
    return spark.createDataFrame(pa.table(arrays, [name for name, _ in fields]))


def make_table_df(spark, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's `.sql` files in DuckDB and return the result."""
    return run_duckdb(data_dir, equivalent_sql(name))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as named tuples, sorted nulls first, with all timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(_ARROW_TYPES["timestamp_ltz"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    row_type = namedtuple(
        "Row", [name.lstrip("_") for name in table.column_names], rename=True
    )
    return sort_rows(map(row_type, *(column.to_pylist() for column in columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def is_close(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    extra = sort_rows((Counter(actual) - Counter(expected)).elements())
    missing = sort_rows((Counter(expected) - Counter(actual)).elements())
    mismatches = [
        (a, b) for a, b in zip(extra, missing) if not all(map(is_close, a, b))
    ]
    assert (
        len(extra) == len(missing) and not mismatches
    ), f"{len(actual)} rows for {len(expected)}\nextra: {extra[:4]}\nmissing: {missing[:4]}"


def group_rows(rows, key) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


@contextmanager
def stopped_at(module, function: str, when=lambda *args: True):
    """Simulate a job crash by patching a module's function to raise on calls matching `when`."""
    original = getattr(module, function)

    def inject_failure(*args):
        if when(*args):
            raise InterruptedError
        return original(*args)

    with mock.patch.object(module, function, inject_failure), pytest.raises(
        InterruptedError
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
