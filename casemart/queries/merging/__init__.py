"""Queries that merge new loads into existing tables without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from casemart.analytics import audits
from casemart.operators.cleaning import clean, with_parsed_timestamp
from casemart.operators.reshape import union_all
from casemart.operators.star import DIM_AGENCY, FACT_TABLE
from casemart.plans import merges, star_maintenance
from casemart.plans.exports import export_case_history
from casemart.plans.star_store import append_to_star
from casemart.queries.modelling import copy_published_star, dim_agency
from casemart.schema import AGENCY, CASE_ID, INGESTED_AT_TS, LOAD_KEY, SUBJECT, TYPE
from casemart.sources.dataset import read_published_star, raw_cases
from casemart.sources.merge_table import MergeTable
from casemart.sources.tables import is_from_batch, read_table, replace_table
from casemart.workspace import new_scratch_path

NEW_LOADS = "new-loads"
ARCHIVE_START = datetime.fromisoformat("2024-02-10T00:00:00+00:00")
ARCHIVE_END = datetime.fromisoformat("2024-04-05T00:00:00+00:00")


def star_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cases to a copy of the published star and return its fact table, flagging new rows."""
    refined_dir = copy_published_star(spark, data_dir)
    append_to_star(
        with_parsed_timestamp(clean(raw_cases(spark, data_dir))), refined_dir, NEW_LOADS
    )
    fact = read_table(spark, refined_dir, FACT_TABLE)
    return fact.withColumn("is_new", is_from_batch(NEW_LOADS))


def star_agency_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate agencies in a copy of the published star and return cases with agency names."""
    return star_maintenance.deduplicate_agencies(
        spark, copy_published_star(spark, data_dir)
    ).wide(AGENCY)


def star_load_withdrawal(
    spark: SparkSession,
    data_dir: str,
    start: datetime = ARCHIVE_START,
    end: datetime = ARCHIVE_END,
) -> DataFrame:
    """Archive a period's loads from a copy of the published star and union both fact tables."""
    refined_dir = copy_published_star(spark, data_dir)
    archive_dir = new_scratch_path(spark, "archive")
    star = star_maintenance.archive_loads(spark, refined_dir, archive_dir, start, end)
    stars_by_location = {
        "star": star,
        "archive": star_maintenance.open_archive(star, archive_dir),
    }
    return union_all(
        stored_star.wide(INGESTED_AT_TS).withColumn("stored_in", lit(location))
        for location, stored_star in stars_by_location.items()
    )


def dim_agency_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new agencies into a copy of the published dimension and return all its members."""
    star = read_published_star(spark, data_dir)
    refined_dir = new_scratch_path(spark, "refined")
    replace_table(star.dimensions[DIM_AGENCY], refined_dir, DIM_AGENCY.table)
    return merges.merge_agencies(raw_cases(spark, data_dir), refined_dir, star.fact)


def agency_key_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published and rebuilt agency keys and report fact rows that would be misattributed."""
    return audits.agency_key_remap(
        read_published_star(spark, data_dir), dim_agency(spark, data_dir)
    )


def file_reload_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge loads into a table that keeps only the latest load of each source file."""
    table = merges.latest_loads(spark, new_scratch_path(spark, "trusted"))
    for batch in _split_into_batches(raw_cases(spark, data_dir)):
        merges.merge_file_loads(table, batch)
    return table.read().select(CASE_ID, *LOAD_KEY, TYPE, AGENCY, SUBJECT)


def case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert loads into a current-state table with one row per case."""
    table = merges.current_cases(spark, new_scratch_path(spark, "trusted"))
    merges.merge_cases(table, *_split_into_batches(raw_cases(spark, data_dir)))
    return table.read()


def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each case's type and agency history with validity intervals (SCD Type 2)."""
    return export_case_history(
        raw_cases(spark, data_dir), new_scratch_path(spark, "history")
    )


def monthly_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published star by month, merge in the raw cases, and return the changes."""
    summary = MergeTable(
        spark, new_scratch_path(spark, "summary"), "monthly_cases", buckets=4
    )
    merges.initialize_summary(summary, read_published_star(spark, data_dir))
    merges.merge_into_summary(summary, raw_cases(spark, data_dir), NEW_LOADS)
    return merges.summary_changes(summary.read(), NEW_LOADS)


def _split_into_batches(raw_df: DataFrame) -> list[DataFrame]:
    """Split rows into two batches by load key hash, keeping loads intact but ignoring their order."""
    in_first_batch = xxhash64(*LOAD_KEY) < 0
    return [raw_df.where(in_first_batch), raw_df.where(~in_first_batch)]
