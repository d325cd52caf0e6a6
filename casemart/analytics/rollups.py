"""Totals and subtotals across the star schema's dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    lit,
    when,
)

from casemart.functions.text import label_issues
from casemart.operators.reshape import sum_if, with_zero_weight_row
from casemart.operators.star import DIM_AGENCY, DIM_SAFETY, DIM_TYPE, StarSchema
from casemart.schema import (
    AGENCY,
    CALENDAR_COLUMNS,
    INGESTED_AT_TS,
    PROMPT_LABEL,
    RESPONSE_LABEL,
    SUBJECT,
    TYPE,
)


def type_agency_safety_cube(star: StarSchema) -> DataFrame:
    """Build a cube of case and distinct subject counts over type, agency and prompt label.

    `rolled_up` is the grouping ID, which distinguishes subtotal nulls from nulls in the data. Its
    bit values are 4 for a rolled-up type, 2 for agency and 1 for label.
    """
    cube_dims = {TYPE: DIM_TYPE, AGENCY: DIM_AGENCY, PROMPT_LABEL: DIM_SAFETY}
    # Aggregate on surrogate keys, which are much shorter than names, and join the names back later.
    encoded_dims = {
        dim: _replace_value_with_key(star.dimensions[dim], dim.key, column)
        for column, dim in cube_dims.items()
    }
    cases = StarSchema(star.fact, encoded_dims).wide(*cube_dims)
    # Pre-aggregate to limit skew: each subject has at most one row per combination of dimensions.
    counts = cases.groupBy(*cube_dims, SUBJECT).agg(count("*").alias("cases"))
    cube = _build_cube(with_zero_weight_row(counts), list(cube_dims))
    cube = cube.withColumnsRenamed(
        {column: dim.key for column, dim in cube_dims.items()}
    )
    return (
        StarSchema(cube, star.dimensions)
        .wide(*cube_dims)
        .select("rolled_up", *cube_dims, "cases", "subjects")
        .where((col("cases") > 0) | (col("rolled_up") == 7))
    )


def calendar_rollup(star: StarSchema) -> DataFrame:
    """Count cases, loads and agencies at each `level`: day, month, year, weekday and all."""
    levels = {
        "day": ["ano", "mes", "dia"],
        "month": ["ano", "mes"],
        "year": ["ano"],
        "weekday": ["dia_semana"],
    }
    level_labels = (
        when(grouping(columns[-1]) == 0, name) for name, columns in levels.items()
    )
    return (
        with_zero_weight_row(
            star.counts_by_key(*CALENDAR_COLUMNS, INGESTED_AT_TS, AGENCY)
        )
        .groupingSets([*levels.values(), []], *CALENDAR_COLUMNS)
        .agg(
            coalesce(*level_labels, lit("all")).alias("level"),
            F.sum("cases").alias("cases"),
            count_distinct(INGESTED_AT_TS).alias("loads"),
            count_distinct(AGENCY).alias("agencies"),
        )
        .select("level", *CALENDAR_COLUMNS, "cases", "loads", "agencies")
        .where((col("cases") > 0) | (col("level") == "all"))
    )


def safety_issue_counts(star: StarSchema) -> DataFrame:
    """Count cases with each safety issue in the prompt, the response and both, per type."""
    in_prompt = array_contains("prompt_issues", col("issue"))
    in_response = array_contains("response_issues", col("issue"))
    return (
        star.counts_by_key(TYPE, PROMPT_LABEL, RESPONSE_LABEL)
        .withColumn("prompt_issues", label_issues(col(PROMPT_LABEL)))
        .withColumn("response_issues", label_issues(col(RESPONSE_LABEL)))
        .withColumn("issue", explode(array_union("prompt_issues", "response_issues")))
        .groupBy(TYPE, "issue")
        .agg(
            sum_if(in_prompt).alias("prompt_cases"),
            sum_if(in_response).alias("response_cases"),
            sum_if(in_prompt & in_response).alias("both_cases"),
        )
    )


def _replace_value_with_key(dim_df: DataFrame, key: str, column: str) -> DataFrame:
    """Replace each value in `column` with the minimum key for that value, preserving nulls."""
    min_key = F.min(key).over(Window.partitionBy(column))
    return dim_df.select(key, when(col(column).isNotNull(), min_key).alias(column))


def _build_cube(counts: DataFrame, dim_columns: list[str]) -> DataFrame:
    """Build the `cases` and `subjects` cube from counts grouped by subject and three dimensions.

    A distinct count would shuffle each subject once for each of the eight grouping sets. Instead,
    partition by subject, flag each subject's first row in every group and count the flagged rows.
    """
    # Set the partition count explicitly: these rows compress so well that partitions coalesced by
    # shuffle size would be expensive to sort.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = counts.repartition(num_partitions, SUBJECT)

    grouping_bits = dict(zip(dim_columns, (4, 2, 1)))
    subject_window = Window.partitionBy(SUBJECT).orderBy(*dim_columns)
    counts = counts.withColumn("first_7", F.row_number().over(subject_window) == 1)
    # Each sort covers two grouping sets: one dimension alone, and that dimension with the next.
    for column, next_column in zip(dim_columns, [*dim_columns[1:], dim_columns[0]]):
        dim_window = Window.partitionBy(SUBJECT, column).orderBy(next_column)
        row_number = F.row_number().over(dim_window)
        rank = F.rank().over(dim_window)
        single_gid = 7 - grouping_bits[column]
        pair_gid = 7 - grouping_bits[column] - grouping_bits[next_column]
        first_row_flags = {
            f"first_{single_gid}": row_number == 1,
            f"first_{pair_gid}": row_number == rank,
        }
        counts = counts.withColumns(first_row_flags)

    grouping_id = F.grouping_id()
    is_first = when(grouping_id == 0, True)
    for gid in range(1, 8):
        is_first = is_first.when(grouping_id == gid, col(f"first_{gid}"))
    return counts.cube(*dim_columns).agg(
        grouping_id.cast("int").alias("rolled_up"),
        F.sum("cases").alias("cases"),
        count(when(is_first, col(SUBJECT))).alias("subjects"),
    )
