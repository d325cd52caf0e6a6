"""Dashboard and reporting queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casemart.analytics import agencies, dashboard, rollups, search, trends
from casemart.functions import text
from casemart.operators.cleaning import count_cleaned_variants
from casemart.operators.reshape import empty_dataframe, union_all
from casemart.schema import (
    AGENCY,
    COMPLAINT,
    MEASURE,
    PRAISE,
    SUBJECT,
    TYPE,
    WRONGDOING,
)
from casemart.sources.dataset import read_published_star, raw_cases
from casemart.workspace import checkpoint_eagerly

_SESSION_SCHEMA = (
    "step int, selected_type string, panel string, position int, label string, amount bigint, "
    f"pct double, shown string, {TYPE} string, {AGENCY} string, {SUBJECT} string"
)


def denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its case type and agency names."""
    return read_published_star(spark, data_dir).wide(TYPE, AGENCY)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard overview: KPIs, case types, top agencies and the type selector."""
    return dashboard.overview(read_published_star(spark, data_dir))


def dashboard_session(
    spark: SparkSession,
    data_dir: str,
    selections: Iterable[str | None] = (COMPLAINT, PRAISE, None, WRONGDOING),
) -> DataFrame:
    """Simulate a session on a view loaded once: the overview as step 0, then each drill-down."""
    session = dashboard.DashboardSession(read_published_star(spark, data_dir))
    step_dfs = [session.opening_page().withColumn("step", lit(0))]
    for step, selected in enumerate(selections, 1):
        panels = {
            "selected_agencies": session.top_agencies(selected).toDF(
                "position", "label", "amount"
            ),
            "selected_cases": session.cases(selected).withColumnRenamed(
                MEASURE, "amount"
            ),
        }
        for panel, panel_df in panels.items():
            metadata = {"step": step, "selected_type": selected, "panel": panel}
            step_dfs.append(
                panel_df.withColumns(
                    {name: lit(value) for name, value in metadata.items()}
                )
            )
    return union_all([empty_dataframe(spark, _SESSION_SCHEMA), *step_dfs])


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cases, case types and agencies."""
    return dashboard.headline_kpis(
        read_published_star(spark, data_dir).counts_by_key(TYPE, AGENCY)
    )


def volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank case types by case count."""
    return dashboard.volume_by_type(
        read_published_star(spark, data_dir).counts_by_key(TYPE)
    )


def share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's percentage of the cases with a non-null type."""
    counts_df = checkpoint_eagerly(
        read_published_star(spark, data_dir).counts_by_key(TYPE)
    )
    return dashboard.share_by_type(counts_df)


def type_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the case type selector."""
    return dashboard.type_options(
        read_published_star(spark, data_dir).counts_by_key(TYPE)
    )


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agencies by case count."""
    return dashboard.top_agencies(
        read_published_star(spark, data_dir).counts_by_key(AGENCY)
    )


def top_agencies_for_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agencies by case count, per case type and overall."""
    counts_df = read_published_star(spark, data_dir).counts_by_key(TYPE, AGENCY)
    return dashboard.top_agencies_per_selection(counts_df)


def top_complaint_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agencies by complaint count, computed directly from the raw cases."""
    counts_df = count_cleaned_variants(raw_cases(spark, data_dir), TYPE, AGENCY)
    return dashboard.top_agencies(counts_df, COMPLAINT).withColumnRenamed(
        "cases", "complaints"
    )


def format_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's case count, both as a number and with thousands separators."""
    counts_df = read_published_star(spark, data_dir).counts(AGENCY)
    return counts_df.withColumn("shown", text.format_thousands(col("cases")))


def filter_by_type(
    spark: SparkSession, data_dir: str, selected: str | None = PRAISE
) -> DataFrame:
    """Filter the dashboard's denormalized view by the selected case type."""
    return dashboard.of_type(denormalize_star(spark, data_dir), selected)


def detail_rows(
    spark: SparkSession, data_dir: str, selected: str | None = COMPLAINT
) -> DataFrame:
    """Return the dashboard's detail table for the selected case type."""
    return dashboard.detail_rows(read_published_star(spark, data_dir), selected)


def case_search(
    spark: SparkSession, data_dir: str, term: str = "caixa d'agua"
) -> DataFrame:
    """Search the raw cases for a term (case- and accent-insensitive)."""
    return search.search_cases(raw_cases(spark, data_dir), term)


def agency_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scorecard row per agency, with case counts by type."""
    return agencies.count_cases_by_agency_and_type(read_published_star(spark, data_dir))


def agency_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all agencies by case count, with cumulative shares."""
    return agencies.compute_agency_concentration(read_published_star(spark, data_dir))


def top_subjects_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's five most frequent subjects."""
    return agencies.top_subjects(read_published_star(spark, data_dir))


def agency_safety_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's safety issue rates for prompts and responses."""
    return agencies.safety_rates(read_published_star(spark, data_dir))


def type_agency_safety_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases and distinct subjects by type, agency and prompt label, with all subtotals."""
    return rollups.type_agency_safety_cube(read_published_star(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases, loads and agencies by day, month, year and weekday."""
    return rollups.calendar_rollup(read_published_star(spark, data_dir))


def safety_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count individual safety issues by type, for prompts and responses."""
    return rollups.safety_issue_counts(read_published_star(spark, data_dir))


def agency_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's monthly case count with its change, running total and rank."""
    return trends.agency_monthly_trend(read_published_star(spark, data_dir))


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each agency's daily case count relative to the previous four weeks."""
    return trends.daily_volume_spikes(read_published_star(spark, data_dir))


def rising_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten fastest-growing subjects."""
    return trends.rising_subjects(read_published_star(spark, data_dir))
