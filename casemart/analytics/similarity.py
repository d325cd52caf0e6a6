"""Agency similarity: cosine similarity of case subjects and fuzzy matching of names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    min_by,
    rint,
    sqrt,
)

from casemart.analytics.agencies import subject_counts
from casemart.analytics.dashboard import TOP_AGENCIES, sum_cases_by
from casemart.functions.folding import one_edit_keys
from casemart.operators.cleaning import count_cleaned_variants
from casemart.operators.components import connected_components
from casemart.operators.cosine import find_similar_vectors
from casemart.operators.lookup import lookup_join, lookup_join_all
from casemart.operators.ordering import number_rows, top_rows
from casemart.operators.sizing import repartition_if_small
from casemart.operators.star import StarSchema
from casemart.schema import AGENCY, SUBJECT
from casemart.workspace import checkpoint_eagerly, materialize_to_parquet

MIN_CASES = 20

# Parallelism settings for multiplying the agency-by-subject matrix.
_MIN_TASKS = 8
_CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SubjectVectors:
    """L2-normalized subject count vectors per agency, with `node` IDs assigned in name order."""

    agencies: DataFrame
    cells: DataFrame

    def close_pairs(self, least: float = 0.0, nearest: int | None = None) -> DataFrame:
        """Return similar node pairs using `find_similar_vectors`."""
        num_vectors, num_entries = self.agencies.agg(
            count("*"), F.sum("subjects")
        ).first()
        num_tasks = _MIN_TASKS + (num_entries or 0) // _CELLS_PER_TASK
        return find_similar_vectors(
            self.cells, num_vectors, num_tasks, least=least, nearest=nearest
        )


def subject_vectors(star: StarSchema, min_cases: int = MIN_CASES) -> SubjectVectors:
    """Build vectors for named agencies that have at least `min_cases` cases with a subject."""
    counts = checkpoint_eagerly(subject_counts(star).where(col(AGENCY) != ""))
    agency_stats = counts.groupBy(AGENCY).agg(
        F.sum("cases").alias("cases"),
        F.sum(F.pow("cases", 2)).alias("squares"),
        count("*").alias("subjects"),
    )
    numbered = number_rows(
        agency_stats.where(col("cases") >= min_cases), [AGENCY], "node"
    )
    agencies = materialize_to_parquet(numbered.withColumn("node", col("node") - 1))
    entries = (
        lookup_join(counts, agencies.select(AGENCY, "node", "squares"), [AGENCY])
        .dropna(subset="node")
        .select("node", SUBJECT, col("cases") / sqrt("squares"))
        .toDF("vector", "feature", "weight")
    )
    return SubjectVectors(agencies, entries)


def similar_agencies(star: StarSchema, num_neighbors: int = 3) -> DataFrame:
    """Return each agency's nearest neighbors by subject cosine similarity, with overlap counts."""
    vectors = subject_vectors(star)
    agency_lookup = vectors.agencies.select("node", AGENCY, "squares")
    lookups = [
        (agency_lookup.toDF("left", AGENCY, "squares"), ["left"]),
        (agency_lookup.toDF("right", "peer", "peer_squares"), ["right"]),
    ]
    # The dot product of the raw counts is an integer, so rounding it removes floating-point error
    # that depends on summation order.
    norm_product = sqrt(col("squares") * col("peer_squares"))
    similarity = rint(col("cosine") * norm_product) / norm_product
    return lookup_join_all(vectors.close_pairs(nearest=num_neighbors), lookups).select(
        AGENCY,
        "position",
        "peer",
        similarity.alias("similarity"),
        col("shared").alias("shared_subjects"),
    )


def subject_communities(star: StarSchema, min_similarity: float = 0.5) -> DataFrame:
    """Cluster agencies into policy areas: connected components of the subject similarity graph.

    Each community is labeled with the agency name that sorts first.
    """
    vectors = subject_vectors(star)
    edges = vectors.close_pairs(least=min_similarity).select("left", "right")
    members = _add_component_roots(vectors.agencies, edges)
    communities = members.groupBy("root").agg(
        F.min(AGENCY).alias("community"),
        count("*").alias("agencies"),
        F.sum("cases").alias("community_cases"),
    )
    return lookup_join(members.select(AGENCY, "root"), communities, ["root"]).drop(
        "root"
    )


def agency_name_groups(raw_df: DataFrame) -> DataFrame:
    """Group cleaned agency names that differ by case, accents or a chain of single edits.

    Each row includes the group's `canonical_name` (the variant with the most cases) and its size.
    """
    variants = sum_cases_by(
        count_cleaned_variants(raw_df, AGENCY).where(col(AGENCY) != ""), AGENCY
    )
    names = materialize_to_parquet(
        number_rows(variants, [desc("cases"), AGENCY], "node")
    )
    members = group_similar_names(names)
    groups = members.groupBy("root").agg(
        min_by(AGENCY, "node").alias("canonical_name"),
        count("*").alias("spellings"),
        F.sum("cases").alias("group_cases"),
    )
    return lookup_join(members.select(AGENCY, "cases", "root"), groups, ["root"]).drop(
        "root"
    )


def group_similar_names(names: DataFrame) -> DataFrame:
    """Add `root`, the minimum `node` ID (a bigint) in each group of similar agency names."""
    return _add_component_roots(names, _build_one_edit_edges(names))


def top_canonical_agencies(raw_df: DataFrame, k: int = TOP_AGENCIES) -> DataFrame:
    """Return the top `k` agencies by case count after merging name variants.

    `missed_cases` counts cases under non-canonical names, which an exact-name ranking would omit.
    """
    agencies = (
        agency_name_groups(raw_df)
        .where(col(AGENCY) == col("canonical_name"))
        .select(
            AGENCY,
            col("group_cases").alias("cases"),
            "spellings",
            (col("group_cases") - col("cases")).alias("missed_cases"),
        )
    )
    return top_rows(agencies, [desc("cases"), AGENCY], k).select(
        "position", *agencies.columns
    )


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Link names that share a match key to that key's minimum node, avoiding pairwise comparison."""
    # A plain explode would make Spark compute the keys twice, once for its non-empty array filter.
    match_key = explode_outer(one_edit_keys(col(AGENCY))).alias("key")
    node_keys = checkpoint_eagerly(
        repartition_if_small(names).select("node", match_key)
    )
    shared_keys = node_keys.groupBy("key").agg(
        F.min("node").alias("least"), count("*").alias("names")
    )
    shared_keys = materialize_to_parquet(
        shared_keys.where(col("names") > 1).drop("names")
    )
    edges = lookup_join(node_keys, shared_keys, ["key"]).where(
        col("node") != col("least")
    )
    return edges.select("node", "least").distinct()


def _add_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = nodes.join(connected_components(edges), "node", "left")
    return materialize_to_parquet(joined.withColumn("root", coalesce("root", "node")))
