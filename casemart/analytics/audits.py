"""Data quality audits for loads and the star schema: duplicates, changes and integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from casemart.functions.text import safety_label, sentence_case, tidy_whitespace
from casemart.operators.cleaning import count_cleaned_variants, with_parsed_timestamp
from casemart.operators.history import with_adjacent_timestamps
from casemart.operators.lookup import lookup_join, lookup_join_all
from casemart.operators.ordering import with_running_totals
from casemart.operators.profile import value_counts
from casemart.operators.reshape import stack, sum_if, union_all
from casemart.operators.star import DIM_AGENCY, StarSchema
from casemart.schema import (
    AGENCY,
    CASE_ID,
    CATEGORY_COLUMNS,
    INGESTED_AT_TS,
    LOAD_KEY,
    PROMPT_ISSUES,
    RESPONSE_ISSUES,
    SOURCE_COLUMNS,
    SOURCE_FILE,
    TYPE,
)
from casemart.workspace import materialize_to_parquet


def safety_label_map(raw_df: DataFrame) -> DataFrame:
    """Map each distinct raw safety text to its label, with prompt and response row counts."""
    return (
        raw_df.select(
            posexplode(array(PROMPT_ISSUES, RESPONSE_ISSUES)).alias("side", "raw_text")
        )
        .groupBy("raw_text")
        .agg(
            safety_label(col("raw_text")).alias("label"),
            count_if(col("side") == 0).alias("prompt_rows"),
            count_if(col("side") == 1).alias("response_rows"),
        )
    )


def cleaning_impact(raw_df: DataFrame) -> DataFrame:
    """Count the raw variants and rows for each subject, agency and type affected by cleaning."""
    raw_value = col("spelling")
    cleaned_value = col("cleaned_value")
    is_type = col("column_name") == TYPE
    unpivoted = stack(
        {"column_name": name, "spelling": col(name)} for name in CATEGORY_COLUMNS
    )
    return (
        raw_df.select(unpivoted)
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("cases"))
        .withColumn("cleaned_value", tidy_whitespace(raw_value))
        .withColumn(
            "cleaned_value",
            when(is_type, sentence_case(cleaned_value)).otherwise(cleaned_value),
        )
        .groupBy("column_name", "cleaned_value")
        .agg(
            F.sum("cases").alias("row_count"),
            sum_if(raw_value != cleaned_value).alias("changed_rows"),
            count("*").alias("spellings"),
        )
        .where(col("changed_rows") > 0)
    )


def type_mix_drift(raw_df: DataFrame) -> DataFrame:
    """Compute the total variation distance of each load's type mix from that of all prior loads."""
    load_counts = materialize_to_parquet(
        count_cleaned_variants(raw_df, *LOAD_KEY, TYPE)
        .dropna(subset=[TYPE, INGESTED_AT_TS])
        .groupBy(SOURCE_FILE, INGESTED_AT_TS, TYPE)
        .agg(F.sum("cases").alias("cases"))
    )
    prior_counts = _count_prior_cases(load_counts)
    baselines = (
        prior_counts.where(col(TYPE).isNull())
        .drop(TYPE)
        .toDF(INGESTED_AT_TS, "baseline_rows")
    )
    load_sizes = load_counts.groupBy(SOURCE_FILE, INGESTED_AT_TS).agg(
        F.sum("cases").alias("load_rows")
    )
    joined = lookup_join_all(
        load_counts,
        [
            (prior_counts, [INGESTED_AT_TS, TYPE]),
            (baselines, [INGESTED_AT_TS]),
            (load_sizes, [SOURCE_FILE, INGESTED_AT_TS]),
        ],
    )
    # Share differences sum to zero, so half the L1 distance equals the sum of the positive ones.
    # Only types present in a load can increase, which avoids a cross join of loads and types.
    # A common denominator keeps the numerators integral, avoiding floating-point error in the sum.
    load_rows, baseline_rows = (
        col(name).cast("decimal(18,0)") for name in ("load_rows", "baseline_rows")
    )
    positive_diff = greatest(
        col("cases") * baseline_rows - col("before") * load_rows, lit(0)
    )
    distance = try_divide(
        F.sum(positive_diff).cast("double"), (load_rows * baseline_rows).cast("double")
    )
    by_load = joined.groupBy(SOURCE_FILE, INGESTED_AT_TS, "load_rows", "baseline_rows")
    return by_load.agg(distance.alias("distance"))


def count_duplicates_per_load(raw_df: DataFrame) -> DataFrame:
    """Count each load's total rows, distinct rows and distinct rows not seen in an earlier load."""
    digest_counts = raw_df.groupBy(_content_digest(), *LOAD_KEY).agg(
        count("*").alias("cases")
    )
    # Aggregate in one pass by load (for row counts) and by digest (for the first load containing it).
    is_digest_group = col("digest").isNotNull()
    return (
        with_parsed_timestamp(digest_counts)
        .withColumn("place", struct(INGESTED_AT_TS, *LOAD_KEY))
        .groupingSets([["digest"], list(LOAD_KEY)], "digest", *LOAD_KEY)
        .agg(
            F.min("place").alias("load"),
            F.sum("cases").alias("cases"),
            count("*").alias("contents"),
        )
        .groupBy(*(col("load")[name].alias(name) for name in LOAD_KEY))
        .agg(
            sum_if(~is_digest_group, "cases").alias("total_rows"),
            sum_if(~is_digest_group, "contents").alias("distinct_rows"),
            count_if(is_digest_group).alias("new_rows"),
        )
    )


def reload_diff(raw_df: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged cases between consecutive snapshots of a file."""
    # Emit each row twice: as the new side of its snapshot's diff and the old side of the next diff.
    diff_sides = stack(
        [
            {
                INGESTED_AT_TS: col(INGESTED_AT_TS),
                "previous_at": col("previous_at"),
                "is_new": True,
            },
            {
                INGESTED_AT_TS: col("next_at"),
                "previous_at": col(INGESTED_AT_TS),
                "is_new": False,
            },
        ]
    )
    diff_keys = (SOURCE_FILE, INGESTED_AT_TS, "previous_at")
    in_new = col("in_new")
    in_old = col("in_old")
    is_unchanged = col("same")
    return (
        lookup_join(raw_df, _reloaded_files(raw_df), LOAD_KEY)
        .select(SOURCE_FILE, CASE_ID, *SOURCE_COLUMNS, diff_sides)
        .dropna(subset=list(diff_keys))
        .groupBy(*diff_keys, CASE_ID, _content_digest())
        .agg(bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old"))
        .groupBy(*diff_keys, CASE_ID)
        .agg(
            bool_or(in_new).alias("in_new"),
            bool_or(in_old).alias("in_old"),
            bool_and(in_new & in_old).alias("same"),
        )
        .groupBy(*diff_keys)
        .agg(
            count_if(~in_old).alias("added"),
            count_if(~in_new).alias("removed"),
            count_if(in_new & in_old & ~is_unchanged).alias("changed"),
            count_if(is_unchanged).alias("unchanged"),
        )
    )


def star_integrity(star: StarSchema) -> DataFrame:
    """Count unused members and fact rows with matched, null or orphan keys for each dimension."""
    dimensions = star.dimensions
    fact_keys = star.fact.select(
        stack({"dimension": dim.table, "key": col(dim.key)} for dim in dimensions)
    )
    dimension_keys = (
        table.select(lit(dim.table), dim.key, lit(1)).toDF(
            "dimension", "key", "members"
        )
        for dim, table in dimensions.items()
    )
    # Uncounted null-key rows keep a dimension in the output even if it and the fact table are empty.
    placeholders = star.fact.sparkSession.range(1).select(
        stack({"dimension": dim.table} for dim in dimensions)
    )
    is_member = col("members") > 0
    is_null_key = col("key").isNull()
    return (
        union_all(
            [fact_keys.withColumn("cases", lit(1)), *dimension_keys, placeholders]
        )
        .groupBy("dimension", "key")
        .agg(count("cases").alias("cases"), count("members").alias("members"))
        .groupBy("dimension")
        .agg(
            F.sum("members").alias("members"),
            sum_if(col("cases") == 0, "members").alias("unused_members"),
            sum_if(is_member & ~is_null_key).alias("matched_rows"),
            sum_if(is_null_key).alias("null_key_rows"),
            sum_if(~is_member & ~is_null_key).alias("orphan_rows"),
            count_if(~is_member & ~is_null_key).alias("orphan_keys"),
        )
    )


def agency_key_remap(published_star: StarSchema, rebuilt_dim: DataFrame) -> DataFrame:
    """Map published agency keys to rebuilt keys and show where old facts would be misattributed.

    An agency published under several surrogate keys gets one row per key, as each needs a mapping.
    """
    key = DIM_AGENCY.key
    new_dim = rebuilt_dim.select(col(key).cast("bigint"), AGENCY).toDF(
        "new_key", "new_name"
    )
    old_dim = (
        published_star.dimensions[DIM_AGENCY]
        .select(col(key).alias("old_key"), col(AGENCY).alias("old_name"))
        .join(
            value_counts(published_star.fact, key).toDF("old_key", "old_fact_rows"),
            "old_key",
            "left",
        )
        .join(new_dim.toDF("old_key", "heir"), "old_key", "left")
    )
    old_key = col("old_key")
    new_key = col("new_key")
    status = (
        when(old_key.isNull(), "added")
        .when(new_key.isNull(), "dropped")
        .when(old_key == new_key, "same")
        .otherwise("moved")
    )
    return old_dim.join(
        new_dim, col("old_name").eqNullSafe(col("new_name")), "full"
    ).select(
        coalesce("old_name", "new_name").alias(AGENCY),
        old_key,
        new_key,
        status.alias("status"),
        coalesce("old_fact_rows", lit(0)).alias("old_fact_rows"),
        when(status != "same", col("heir")).alias("misread_as"),
    )


def _count_prior_cases(counts: DataFrame) -> DataFrame:
    """Count cases strictly `before` each timestamp, per type. A null type means all types."""
    by_timestamp = counts.groupingSets(
        [[TYPE, INGESTED_AT_TS], [INGESTED_AT_TS]], TYPE, INGESTED_AT_TS
    )
    totals = by_timestamp.agg(F.sum("cases").alias("cases"))
    running_totals = with_running_totals(
        totals, [INGESTED_AT_TS], {"so_far": col("cases")}, within=[TYPE]
    )
    return materialize_to_parquet(
        running_totals.select(
            INGESTED_AT_TS, TYPE, (col("so_far") - col("cases")).alias("before")
        )
    )


def _reloaded_files(raw_df: DataFrame) -> DataFrame:
    """Return loads of files with multiple snapshots, with current, previous and next timestamps."""
    loads = (
        count_cleaned_variants(raw_df, *LOAD_KEY)
        .drop("cases")
        .dropna(subset=INGESTED_AT_TS)
    )
    load_history = with_adjacent_timestamps(loads, SOURCE_FILE, INGESTED_AT_TS)
    return materialize_to_parquet(
        load_history.dropna("all", subset=["previous_at", "next_at"])
    )


def _content_digest() -> Column:
    """Return the full SHA-256 digest of a row's source columns, to avoid shuffling the text."""
    return unhex(sha2(to_json(array(*SOURCE_COLUMNS)), 256)).alias("digest")
