"""Key-preserving maintenance for a stored star schema: agency deduplication and load archival."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, min_by, struct

from casemart.analytics.similarity import group_similar_names
from casemart.operators.lookup import lookup_join
from casemart.operators.star import DIM_AGENCY, DIM_TIME, FACT_TABLE, StarSchema
from casemart.plans.star_store import finish_rewrite, open_star, rewrite_star
from casemart.schema import AGENCY, INGESTED_AT_TS
from casemart.sources import files
from casemart.sources.tables import read_append_table
from casemart.workspace import materialize_to_parquet


def deduplicate_agencies(spark: SparkSession, refined_dir: str) -> StarSchema:
    """Merge agencies whose names differ by case, accents or a chain of single-character edits.

    The member with the most cases survives, with ties broken by name and then by smallest key.
    Duplicates are removed from the dimension and their fact rows are remapped to the survivor's key.
    Returns the updated star schema. Idempotent; a rerun completes an interrupted run.
    """
    finish_rewrite(spark, refined_dir)
    star = open_star(spark, refined_dir)
    key = DIM_AGENCY.key
    agencies = star.dimensions[DIM_AGENCY]
    agency_counts = agencies.where(col(AGENCY) != "").join(
        star.fact.groupBy(key).count(), key, "left"
    )
    agency_counts = agency_counts.fillna({"count": 0}).withColumn(
        "node", col(key).cast("bigint")
    )
    name_groups = group_similar_names(materialize_to_parquet(agency_counts))
    precedence = struct(-col("count"), AGENCY, key)
    survivors = name_groups.groupBy("root").agg(
        min_by(key, precedence).alias("survivor")
    )
    key_mapping = lookup_join(name_groups, survivors, ["root"]).where(
        col(key) != col("survivor")
    )
    key_mapping = materialize_to_parquet(key_mapping.select(key, "survivor"))
    if key_mapping.isEmpty():
        return star

    deduplicated = lookup_join(agencies, key_mapping, [key]).where(isnull("survivor"))
    remapped_fact = lookup_join(star.fact, key_mapping, [key]).withColumn(
        key, coalesce("survivor", key)
    )
    tables = {
        DIM_AGENCY.table: deduplicated.drop("survivor"),
        FACT_TABLE: remapped_fact.drop("survivor"),
    }
    return rewrite_star(star, refined_dir, tables)


def archive_loads(
    spark: SparkSession,
    refined_dir: str,
    archive_dir: str,
    start: datetime,
    end: datetime,
) -> StarSchema:
    """Move time dimension members in `[start, end)` and their fact rows to the archive.

    Previously archived rows are preserved, and surrogate keys are never changed or reused. Returns
    the updated star schema. Idempotent; a rerun completes an interrupted run.
    """
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("both ends of the period need an offset from UTC")
    archive_dir = files.qualify_path(spark, archive_dir)
    if archive_dir == files.qualify_path(spark, refined_dir):
        raise ValueError("the archive needs a folder of its own")
    finish_rewrite(spark, refined_dir)
    star = open_star(spark, refined_dir)
    key = DIM_TIME.key
    in_period = (col(INGESTED_AT_TS) >= lit(start)) & (col(INGESTED_AT_TS) < lit(end))
    keys_to_archive = (
        star.dimensions[DIM_TIME]
        .where(in_period)
        .select(key, lit(True).alias("leaves"))
    )
    if keys_to_archive.isEmpty():
        return star

    def filter_tables(archived: bool) -> dict[str, DataFrame]:
        return {
            name: lookup_join(star.tables()[name], keys_to_archive, [key])
            .where(isnotnull("leaves") == archived)
            .drop("leaves")
            for name in (DIM_TIME.table, FACT_TABLE)
        }

    return rewrite_star(
        star, refined_dir, filter_tables(False), archive_dir, filter_tables(True)
    )


def open_archive(star: StarSchema, archive_dir: str) -> StarSchema:
    """Read the archived fact table and time dimension, reusing the other dimensions of `star`."""
    fact, time_dim = (
        read_append_table(
            star.fact.sparkSession, archive_dir, name, star.tables()[name].schema
        )
        for name in (FACT_TABLE, DIM_TIME.table)
    )
    return StarSchema(fact, {**star.dimensions, DIM_TIME: time_dim})
