"""Register Parquet directories as catalog tables and run user SQL against them."""

import logging
import re
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemart.operators.profile import describe_columns
from casemart.operators.reshape import union_all
from casemart.schema import unique_names
from casemart.session import run_concurrently
from casemart.sources import files
from casemart.sources.tables import replace_table

log = logging.getLogger(__name__)


def register_folders(
    spark: SparkSession, root: str, database: str, database_location: str | None = None
) -> list[str]:
    """Register each directory under `root` in place as an external table and return the names.

    Schemas and partitions are discovered from the files. Rerunning picks up directories that were
    added, moved or rewritten. Visibility to other sessions depends on the session's catalog.
    """
    paths = {}
    for folder in files.list_names(spark, root, folders=True):
        if (table := _table_name(folder)) in paths:
            raise ValueError(
                f"{paths[table]} and {folder} would both be the table {table}"
            )
        paths[table] = files.child(root, folder)
    register_tables(spark, paths, database, database_location)
    return list(paths)


def register_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    database: str,
    database_location: str | None = None,
) -> None:
    """Register each Parquet path as an external table named by its key, without copying data."""
    location_clause = (
        f" LOCATION {_quote_string_literal(database_location)}"
        if database_location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
    )

    def register(table: str) -> None:
        _register_table(spark, database, table, files.qualify_path(spark, paths[table]))

    run_concurrently(spark, register, paths)


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per table column, in schema order, with its type and the table's row count."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    return union_all(
        describe_columns(
            spark.table(_quote_identifier(database, table.tableName))
        ).select(lit(table.tableName).alias("table_name"), "*")
        for table in tables
        if not table.isTemporary
    )


def run_sql(
    spark: SparkSession,
    database: str,
    statement: str,
    parameters: Mapping[str, object],
    results_dir: str,
) -> DataFrame:
    """Run a query with `:name` parameters, save the result as a new table and read it back.

    Duplicate column names, such as those from `SELECT *` over a join, get a numeric suffix.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_quote_identifier(database))
    try:
        result_df = spark.sql(statement, args=dict(parameters))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
    result_name = (
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.parquet"
    )
    log.info("saving the result as %s", files.child(results_dir, result_name))
    return replace_table(
        result_df.toDF(*unique_names(result_df.columns)), results_dir, result_name
    )


def _table_name(folder: str) -> str:
    return re.sub(r"\W", "_", folder.removesuffix(".parquet"), flags=re.ASCII).lower()


def _register_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    name = _quote_identifier(database, table)
    is_partitioned = files.has_partitions(spark, path)
    if spark.catalog.tableExists(name):
        metadata = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if metadata["Type"] != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; it is left as it is"
            )
        source_df = spark.read.parquet(path, recursiveFileLookup=True)
        if (
            unquote(metadata["Location"]) == path
            and not (is_partitioned or "# Partition Information" in metadata)
            and spark.table(name).schema == source_df.schema
        ):
            spark.catalog.refreshTable(name)
            return
        # Dropping an external table removes only its metadata, not its data files.
        spark.sql(f"DROP TABLE {name}")
    # Appended batches are stored in non-partition subdirectories, which need recursive lookup.
    spark.catalog.createTable(
        name, path, "parquet", recursiveFileLookup=str(not is_partitioned)
    )
    if is_partitioned:
        spark.catalog.recoverPartitions(name)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_string_literal(text: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"
