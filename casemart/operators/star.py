"""Define the star schema, build it from the trusted layer, and query it."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, when

from casemart.functions.instants import calendar_fields
from casemart.operators.lookup import lookup_join_all
from casemart.operators.ordering import number_rows
from casemart.operators.reshape import empty_dataframe
from casemart.schema import (
    AGENCY,
    INGESTED_AT_TS,
    MEASURE,
    PROMPT_LABEL,
    RESPONSE_LABEL,
    SUBJECT,
    TYPE,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key, natural key and the attributes derived from it."""

    table: str
    key: str
    natural: tuple[str, ...]
    attributes: Callable[[], dict[str, Column]] = dict


Dimensions = Mapping[Dimension, DataFrame]

DIM_TYPE = Dimension("dim_tipo", "sk_tipo", (TYPE,))
DIM_AGENCY = Dimension("dim_orgao", "sk_orgao", (AGENCY,))
DIM_SAFETY = Dimension("dim_safety", "sk_safety", (PROMPT_LABEL, RESPONSE_LABEL))
DIM_TIME = Dimension(
    "dim_tempo",
    "sk_tempo",
    (INGESTED_AT_TS,),
    lambda: calendar_fields(col(INGESTED_AT_TS)),
)
DIMENSIONS = (DIM_TYPE, DIM_AGENCY, DIM_SAFETY, DIM_TIME)
FACT_TABLE = "fato_manifestacoes"

_MEMBER_OF = "member_of"


@dataclass(frozen=True)
class StarSchema:
    """A fact table with one row per case, and the dimension tables it references."""

    fact: DataFrame
    dimensions: Dimensions

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables keyed by table name, dimensions first."""
        return {
            **{dim.table: dim_df for dim, dim_df in self.dimensions.items()},
            FACT_TABLE: self.fact,
        }

    def wide(self, *columns: str) -> DataFrame:
        """Join the given dimension columns to the fact table; null or unmatched keys give nulls."""
        return self._describe(self.fact, columns)

    def counts(self, *columns: str) -> DataFrame:
        """Count `cases` grouped by the given dimension columns."""
        return (
            self.counts_by_key(*columns)
            .groupBy(*columns)
            .agg(F.sum("cases").alias("cases"))
        )

    def counts_by_key(self, *columns: str) -> DataFrame:
        """Like `counts`, but grouped by surrogate keys, for callers that aggregate further.

        The fact table is pre-aggregated on its integer keys, so only the totals are joined to the
        dimensions.
        """
        keys = [dim.key for dim in self._holding(columns)]
        totals_df = self.fact.groupBy(*keys).agg(count("*").alias("cases"))
        return self._describe(totals_df, columns).select(*columns, "cases")

    def keyed_cases(self) -> DataFrame:
        """Return each case with the surrogate key and natural key of every dimension."""
        natural_keys = [name for dim in self.dimensions for name in dim.natural]
        columns = [name for dim in self.dimensions for name in (dim.key, *dim.natural)]
        return self.wide(*natural_keys).select(*columns, SUBJECT, MEASURE)

    def _holding(self, columns: Sequence[str]) -> dict[Dimension, list[str]]:
        columns_by_dim = {
            dim: [name for name in dim_df.columns if name in columns]
            for dim, dim_df in self.dimensions.items()
        }
        return {dim: names for dim, names in columns_by_dim.items() if names}

    def _describe(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        lookups = [
            (self.dimensions[dim].select(dim.key, *names), [dim.key])
            for dim, names in self._holding(columns).items()
        ]
        return lookup_join_all(df, lookups)


def empty_star(spark: SparkSession) -> StarSchema:
    """Create an empty star schema with bigint keys, as the starting point for incremental loads."""
    column_types = {
        name: "string" for name in (TYPE, AGENCY, PROMPT_LABEL, RESPONSE_LABEL, SUBJECT)
    }
    column_types |= {INGESTED_AT_TS: "timestamp_ltz", MEASURE: "int"} | {
        dim.key: "bigint" for dim in DIMENSIONS
    }
    empty_df = empty_dataframe(
        spark,
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items()),
    )
    return StarSchema(
        empty_df.select(*(dim.key for dim in DIMENSIONS), SUBJECT, MEASURE),
        {
            dim: empty_df.select(dim.key, *dim.natural).withColumns(dim.attributes())
            for dim in DIMENSIONS
        },
    )


def distinct_members(
    cases_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the distinct members of several dimensions, including null, in a single scan.

    `member_of` identifies each row's dimension; the other dimensions' columns are null.
    """
    natural_keys = [name for dim in dimensions for name in dim.natural]
    dim_name = coalesce(
        *(when(grouping(dim.natural[0]) == 0, dim.table) for dim in dimensions)
    )
    grouping_sets = [list(dim.natural) for dim in dimensions]
    return cases_df.groupingSets(grouping_sets, *natural_keys).agg(
        dim_name.alias(_MEMBER_OF)
    )


def build_dimensions(
    cases_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> Dimensions:
    """Build each dimension with surrogate keys 1..N: nulls first, then in code-point order."""
    numbered_df = _number_members(distinct_members(cases_df, dimensions), dimensions)
    return {
        dim: _to_dimension_table(numbered_df, dim, col("_number").cast("int"))
        for dim in dimensions
    }


def find_new_members(
    cases_df: DataFrame, existing_dims: Dimensions, max_keys: Mapping[Dimension, int]
) -> Dimensions:
    """Return each dimension's new non-null members, with keys continuing from `max_keys`."""
    dimensions = list(existing_dims)
    members_df = distinct_members(cases_df, dimensions)
    members_df = members_df.dropna(
        "all", subset=[name for dim in dimensions for name in dim.natural]
    )
    existing_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            existing_dims[dim].select(*dim.natural, lit(dim.table).alias(_MEMBER_OF))
            for dim in existing_dims
        ),
    )
    numbered_df = _number_members(
        members_df.subtract(existing_df.select(members_df.columns)), dimensions
    )
    return {
        dim: _to_dimension_table(
            numbered_df,
            dim,
            (col("_number") + max_keys[dim]).cast(dim_df.schema[dim.key].dataType),
        )
        for dim, dim_df in existing_dims.items()
    }


def with_surrogate_keys(cases_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each dimension's surrogate key. Nulls get a null key, even if a null member exists."""
    lookups = [
        (dimensions[dim].select(*dim.natural, dim.key), dim.natural)
        for dim in dimensions
    ]
    return lookup_join_all(cases_df, lookups)


def build_fact(cases_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact row per case, keeping duplicates: surrogate keys, subject and a count of 1."""
    projected_df = cases_df.select(
        *(name for dim in dimensions for name in dim.natural), SUBJECT
    )
    keys = [dim.key for dim in dimensions]
    return with_surrogate_keys(projected_df, dimensions).select(
        *keys, SUBJECT, lit(1).alias(MEASURE)
    )


def preview_dimension(dim_df: DataFrame, dim: Dimension, limit: int = 20) -> DataFrame:
    """Return the first `limit` members of a dimension, ordered by surrogate key."""
    return dim_df.orderBy(dim.key).limit(limit)


def _number_members(
    members_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    sort_columns = [name for dim in dimensions for name in dim.natural]
    return number_rows(members_df, sort_columns, "_number", restart_on=_MEMBER_OF)


def _to_dimension_table(
    numbered_df: DataFrame, dim: Dimension, surrogate_key: Column
) -> DataFrame:
    members_df = numbered_df.where(col(_MEMBER_OF) == dim.table)
    return members_df.select(surrogate_key.alias(dim.key), *dim.natural).withColumns(
        dim.attributes()
    )
