"""Small test corpora and helpers. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    band block chunk decoded end evidence family kept key known license n_words node notices place
    point predicted row rule score secrets size start stays token_ids vector verdict _0 _input
""".split()


def random_prose(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_prose(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, mixed whitespace, duplicates and long text."""
    rng = random.Random(1)
    shared_text = random_prose(rng, 40)
    long_text = random_prose(rng, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "ONE"),
        (6, "Één\u00a0wört 😀\x00 \u2003\x1c\x85 x"),
        (7, shared_text),
        (7, shared_text),
        (7, random_prose(rng, 30)),
        (None, shared_text),
        (None, random_prose(rng, 30)),
        (None, None),
        (-8, "\r\n\t".join(shared_text.split()) + "\n"),
        (9, long_text),
        (10, f"{long_text} tail"),
        (11, "x" * 200_000),
        (12, "a " * 3000),
        (2**63 - 2, "a " * 20),
    ]


def documents(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_no_python_or_key_shuffle(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs or hash-partitioned shuffles."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Pandas", "InArrow", "hashpartitioning")
    )
