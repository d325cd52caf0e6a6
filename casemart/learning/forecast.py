"""Forecast daily case counts per agency using a linear trend and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from casemart.analytics.trends import daily_agency_counts
from casemart.operators.reshape import sum_if
from casemart.operators.star import StarSchema
from casemart.schema import AGENCY

DAYS_PER_WEEK = 7
MIN_HISTORY_DAYS = 2 * DAYS_PER_WEEK

# Forecasts below this threshold, including all negative values, are set to zero.
EPSILON = 1e-6


def forecast_daily_cases(
    star: StarSchema, horizon_days: int = 28, min_cases: int = 20
) -> DataFrame:
    """Forecast `expected_cases` per agency for each `forecast_day` after the last observed day.

    Fits a least-squares model per agency with one intercept per weekday and a single slope. All
    agencies use the same date range, with missing days treated as zero, so the fit reduces to eight
    sums per agency. Returns no rows if there is less than two weeks of history.
    """
    daily_df = daily_agency_counts(star).withColumn("day", unix_date("load_day"))
    first_day, last_day = (
        day or 0 for day in daily_df.agg(F.min("day"), F.max("day")).first()
    )
    history_days = last_day - first_day + 1

    # Days are offsets from the first day, and "weekday" is that offset modulo 7.
    days_by_weekday = [
        range(i, max(history_days, MIN_HISTORY_DAYS), DAYS_PER_WEEK)
        for i in range(DAYS_PER_WEEK)
    ]
    mean_days = [sum(days) / len(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean) ** 2
        for days, mean in zip(days_by_weekday, mean_days)
        for day in days
    )

    day = col("day") - first_day
    weekday = (col("day") - first_day) % DAYS_PER_WEEK
    centered_day = day - lit(mean_days)[weekday]
    weekday_means = array(
        *(sum_if(weekday == i) / len(days) for i, days in enumerate(days_by_weekday))
    )
    coefficients_df = daily_df.groupBy(AGENCY).agg(
        F.sum("cases").alias("total"),
        (F.sum(centered_day * col("cases")) / sum_of_squares).alias("slope"),
        weekday_means.alias("means"),
    )
    expected_cases = col("means")[weekday] + col("slope") * centered_day
    return (
        coefficients_df.where(
            (col("total") >= min_cases) & lit(history_days >= MIN_HISTORY_DAYS)
        )
        .withColumn(
            "day", explode(sequence(lit(last_day + 1), lit(last_day + horizon_days)))
        )
        .select(
            AGENCY,
            date_from_unix_date("day").alias("forecast_day"),
            when(expected_cases >= EPSILON, expected_cases)
            .otherwise(0.0)
            .alias("expected_cases"),
        )
    )
