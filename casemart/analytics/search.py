"""Text search over cases and stratified random sampling for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from casemart.functions.folding import contains_normalized
from casemart.operators.ordering import top_rows
from casemart.operators.star import StarSchema
from casemart.schema import AGENCY, CASE_ID, PROMPT, REPLY, SOURCE_FILE, SUBJECT, TYPE


def search_cases(raw_df: DataFrame, term: str) -> DataFrame:
    """Find rows with `term` in the subject, prompt or reply, ignoring case, accents and spacing."""
    match_flags = {
        f"in_{name}": contains_normalized(col(name), term)
        for name in (SUBJECT, PROMPT, REPLY)
    }
    return (
        raw_df.withColumns(match_flags)
        .where(greatest(*match_flags))
        .select(CASE_ID, SOURCE_FILE, SUBJECT, *match_flags)
    )


def sample_per_type(star: StarSchema, sample_size: int, seed: int) -> DataFrame:
    """Sample `sample_size` cases per type (including null) uniformly without replacement.

    This is equivalent to giving each case an exponential arrival time and taking the earliest.
    Cases have no ID, so identical rows are grouped and their times generated as order statistics:
    the j-th of n is the previous time plus an exponential variate divided by n - j + 1. Each group
    needs at most `sample_size` draws. Draws come from hashing the group's values, so the sample is
    deterministic regardless of partitioning or task retries.
    """
    group_columns = (TYPE, AGENCY, SUBJECT)
    groups = (
        star.wide(TYPE, AGENCY).groupBy(*group_columns).agg(count("*").alias("copies"))
    )
    row_hash = xxhash64(
        lit(seed), "copy", *group_columns, *(isnull(name) for name in group_columns)
    )
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    interarrival_time = -log(uniform) / (col("copies") - col("copy") + 1)
    draws = groups.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(sample_size))))
    ).withColumn(
        "time",
        F.sum(interarrival_time).over(
            Window.partitionBy(*group_columns).orderBy("copy")
        ),
    )

    sampled = top_rows(draws, ["time", AGENCY, SUBJECT], sample_size, within=[TYPE])
    strata = star.counts(TYPE).toDF("stratum", "type_cases")
    return sampled.join(strata, col(TYPE).eqNullSafe(col("stratum"))).select(
        TYPE, "position", "type_cases", AGENCY, SUBJECT
    )
