"""The dashboard's panels and drill-downs.

Panels take case counts, such as `star.counts(TYPE, AGENCY)`, rather than cases. They work equally
on a star, on the monthly summary and on the table that the streaming job keeps current.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from casemart.functions.text import format_thousands
from casemart.operators.ordering import (
    SortOrder,
    number_few_rows,
    number_rows,
    top_rows,
)
from casemart.operators.reshape import stack, union_all, with_zero_weight_row
from casemart.operators.sizing import is_small
from casemart.operators.star import DIM_TYPE, StarSchema
from casemart.schema import AGENCY, MEASURE, SUBJECT, TYPE
from casemart.workspace import checkpoint_eagerly, materialize_to_parquet

# The selector's label for "no filter". Functions take None for that, so a type of this name works.
ALL_TYPES = "Todos"
TOP_AGENCIES = 10


def of_type(rows: DataFrame, selected: str | None) -> DataFrame:
    """The rows of exactly this type; with none selected, all rows, also those without a type."""
    return rows if selected is None else rows.where(col(TYPE) == selected)


def sum_cases_by(counts: DataFrame, column: str) -> DataFrame:
    """The cases of each non-null value of a column."""
    return (
        counts.dropna(subset=column).groupBy(column).agg(F.sum("cases").alias("cases"))
    )


def headline_kpis(counts: DataFrame) -> DataFrame:
    """One row: all `cases`, and the distinct non-null `types` and `agencies` among them."""
    return counts.agg(
        coalesce(F.sum("cases"), lit(0)).alias("cases"),
        count_distinct(TYPE).alias("types"),
        count_distinct(AGENCY).alias("agencies"),
    )


def volume_by_type(counts: DataFrame, few_types: bool = False) -> DataFrame:
    """Each type's cases and its `position`, largest first.

    A caller that has checked the size of the type dimension saves some jobs with `few_types`.
    """
    return _add_position(sum_cases_by(counts, TYPE), [desc("cases"), TYPE], few_types)


def share_by_type(counts: DataFrame, few_types: bool = False) -> DataFrame:
    """`volume_by_type` with each type's percentage, `pct`, of the cases that have a type."""
    typed = counts.dropna(subset=TYPE).agg(F.sum("cases")).scalar()
    return volume_by_type(counts, few_types).withColumn(
        "pct", 100.0 * col("cases") / typed
    )


def type_options(counts: DataFrame, few_types: bool = False) -> DataFrame:
    """The type selector's entries by `position`: all types first, then each in code-point order."""
    # The null type sorts first and becomes the entry for all types.
    choices = _add_position(
        with_zero_weight_row(counts).select(TYPE).distinct(), [TYPE], few_types
    )
    return choices.select("position", coalesce(TYPE, lit(ALL_TYPES)).alias("label"))


def top_agencies(
    counts: DataFrame, selected: str | None = None, k: int = TOP_AGENCIES
) -> DataFrame:
    """The `k` agencies with most cases of the selected type; ties go to the first name."""
    totals = sum_cases_by(of_type(counts, selected), AGENCY)
    return top_rows(totals, [desc("cases"), AGENCY], k).select(
        "position", AGENCY, "cases"
    )


def top_agencies_per_selection(counts: DataFrame, k: int = TOP_AGENCIES) -> DataFrame:
    """`top_agencies` for every entry of the selector at once; null selects all types."""
    totals = (
        counts.dropna(subset=AGENCY)
        .withColumn("selected_type", explode(array_distinct(array(lit(None), TYPE))))
        .groupBy("selected_type", AGENCY)
        .agg(F.sum("cases").alias("cases"))
    )
    leaders = top_rows(totals, [desc("cases"), AGENCY], k, within=["selected_type"])
    return leaders.select("selected_type", "position", AGENCY, "cases")


def detail_rows(star: StarSchema, selected: str | None = None) -> DataFrame:
    """The data table: every case of the selected type, with its agency and subject."""
    return of_type(star.wide(TYPE, AGENCY), selected).select(
        TYPE, AGENCY, SUBJECT, MEASURE
    )


def overview(star: StarSchema) -> DataFrame:
    """The whole opening page from one scan of the fact, as rows by `panel` and `position`."""
    counts = checkpoint_eagerly(star.counts_by_key(TYPE, AGENCY))
    return _build_overview(counts, is_small(star.dimensions[DIM_TYPE]))


class DashboardSession:
    """One visit. The star is read once, as the session starts, and may change or go afterwards."""

    def __init__(self, star: StarSchema):
        self._view = materialize_to_parquet(detail_rows(star))
        by_names = self._view.groupBy(TYPE, AGENCY)
        self._counts = checkpoint_eagerly(by_names.agg(count("*").alias("cases")))
        self._few_types = is_small(star.dimensions[DIM_TYPE])

    def opening_page(self) -> DataFrame:
        """The rows of `overview`."""
        return _build_overview(self._counts, self._few_types)

    def top_agencies(self, selected: str | None) -> DataFrame:
        """The busiest agencies of a selection, from the session's counts alone."""
        return top_agencies(self._counts, selected)

    def cases(self, selected: str | None) -> DataFrame:
        """The data table of a selection."""
        return of_type(self._view, selected)


def _build_overview(counts: DataFrame, few_types: bool) -> DataFrame:
    figures = stack(
        {"position": n, "label": name, "amount": col(name)}
        for n, name in enumerate(("cases", "types", "agencies"), 1)
    )
    shown = when(col("label") == "cases", format_thousands(col("amount")))
    panels = {
        "kpi": headline_kpis(counts).select(figures).withColumn("shown", shown),
        "by_type": share_by_type(counts, few_types),
        "top_agencies": top_agencies(counts),
        "type_options": type_options(counts, few_types),
    }
    common_names = {TYPE: "label", AGENCY: "label", "cases": "amount"}
    page = union_all(
        rows.withColumnsRenamed(common_names).withColumn("panel", lit(name))
        for name, rows in panels.items()
    )
    return page.select("panel", "position", "label", "amount", "pct", "shown")


def _add_position(rows: DataFrame, order: SortOrder, few: bool) -> DataFrame:
    number = number_few_rows if few else number_rows
    return number(rows, order, "position").select(
        col("position").cast("int"), *rows.columns
    )
