"""Case volume trends by UTC day and month.

Cases are aggregated before window functions are applied, so each window partition holds one row
per day or month, even for high-volume agencies and subjects.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    desc,
    lag,
    lit,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from casemart.functions.instants import utc_date, utc_month
from casemart.operators.ordering import rank_by_count, top_rows
from casemart.operators.star import StarSchema
from casemart.schema import AGENCY, INGESTED_AT_TS, SUBJECT
from casemart.workspace import checkpoint_eagerly


def agency_counts(star: StarSchema, period: Column) -> DataFrame:
    """Count cases per agency and period, excluding rows with a null agency or timestamp."""
    non_null_counts = star.counts_by_key(AGENCY, INGESTED_AT_TS).dropna()
    return non_null_counts.groupBy(AGENCY, period).agg(F.sum("cases").alias("cases"))


def daily_agency_counts(star: StarSchema) -> DataFrame:
    """Return `agency_counts` by `load_day`, checkpointed as callers also query its date range."""
    return checkpoint_eagerly(
        agency_counts(star, utc_date(col(INGESTED_AT_TS)).alias("load_day"))
    )


def agency_monthly_trend(star: StarSchema) -> DataFrame:
    """Compute each agency's monthly case count, month-over-month change, running total and rank."""
    cases = col("cases")
    previous_cases = col("previous_cases")
    agency_window = Window.partitionBy(AGENCY).orderBy("month_start")
    trend = (
        agency_counts(star, _month_start())
        .withColumn("previous_cases", _previous_month_cases(AGENCY))
        .withColumn(
            "change_pct", try_divide(100.0 * (cases - previous_cases), previous_cases)
        )
        .withColumn("running_cases", F.sum(cases).over(agency_window))
    )
    return rank_by_count(
        checkpoint_eagerly(trend), "cases", "month_rank", within=["month_start"]
    )


def daily_volume_spikes(
    star: StarSchema, baseline_days: int = 28, z_threshold: int = 3, min_cases: int = 5
) -> DataFrame:
    """Find days when an agency's volume has a z-score above `z_threshold` against its recent days.

    Days without cases count as zero. Only days with a full trailing baseline window are evaluated.
    """
    daily_counts = daily_agency_counts(star)
    baseline_window = Window.partitionBy(AGENCY).orderBy(unix_date("load_day"))
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    # Cross-multiply and square the z-score comparison so it uses exact integer arithmetic.
    cases = col("cases").cast("decimal(18,0)")
    total = col("total")
    scaled_variance = col("scatter")
    scaled_deviation = baseline_days * cases - total
    first_eligible_day = date_add(
        daily_counts.agg(F.min("load_day")).scalar(), baseline_days
    )
    return (
        daily_counts.withColumn(
            "total", coalesce(F.sum(cases).over(baseline_window), lit(0))
        )
        .withColumn(
            "squares", coalesce(F.sum(cases * cases).over(baseline_window), lit(0))
        )
        .withColumn("scatter", baseline_days * col("squares") - total * total)
        .where((col("load_day") >= first_eligible_day) & (cases >= min_cases))
        .where(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
        )
        .select(
            AGENCY,
            "load_day",
            "cases",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )


def rising_subjects(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the top `k` subjects by month-over-month case growth for each month after the first."""
    growing_subjects = (
        star.wide(INGESTED_AT_TS)
        .where(col(INGESTED_AT_TS).isNotNull() & (col(SUBJECT) != ""))
        .groupBy(_month_start(), SUBJECT)
        .agg(count("*").alias("cases"))
        .withColumn("previous_cases", _previous_month_cases(SUBJECT))
        .withColumn("growth", col("cases") - col("previous_cases"))
        .where(col("growth") > 0)
    )
    top_k = checkpoint_eagerly(
        top_rows(growing_subjects, [desc("growth"), SUBJECT], k, ["month_start"])
    )
    # Every subject in the first month grows from zero, so that month is always present in top_k.
    first_month = top_k.agg(F.min("month_start")).scalar()
    return top_k.where(col("month_start") > first_month).select(
        "month_start", "position", SUBJECT, "cases", "previous_cases", "growth"
    )


def _month_start() -> Column:
    return utc_month(col(INGESTED_AT_TS)).alias("month_start")


def _previous_month_cases(partition_column: str) -> Column:
    window = Window.partitionBy(partition_column).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag("cases").over(window)).otherwise(0)
