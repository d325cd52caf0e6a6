"""Read the tables in a corpus directory, each stored as a `<name>.parquet` file or directory.

- `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`
- `labels`: `doc_id` and `toxic` (0 or 1), for a subset of the documents
- `embeddings`: `vec_id` and `embedding`
- `pages`: `page_id` and `url`
"""

from pyspark.sql import DataFrame, SparkSession

from casemart.sources.tables import read_table


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table with all columns present in its files."""
    return read_table(spark, data_dir, f"{name}.parquet")
