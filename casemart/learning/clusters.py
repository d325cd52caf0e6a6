"""Cluster agencies by their case type distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, sqrt

from casemart.operators.reshape import sum_if
from casemart.operators.star import StarSchema
from casemart.schema import AGENCY, CASE_TYPES, TYPE
from casemart.workspace import checkpoint_eagerly

_MAX_ITERATIONS = 300
_MAX_FIT_ATTEMPTS = 20


def cluster_agencies(
    star: StarSchema, num_clusters: int = 4, min_cases: int = 20, seed: int = 42
) -> DataFrame:
    """Run k-means on each agency's distribution over the five official case types.

    Returns each agency's 1-based `cluster` and its Euclidean `distance` to the centroid. The result
    has fewer than `num_clusters` clusters only if there are fewer distinct profiles.
    """
    type_shares = array(
        *(sum_if(col(TYPE) == case_type) / F.sum("cases") for case_type in CASE_TYPES)
    )
    profiles_df = checkpoint_eagerly(
        star.counts_by_key(AGENCY, TYPE)
        .where(col(AGENCY).isNotNull() & col(TYPE).isin(*CASE_TYPES))
        .groupBy(AGENCY)
        .agg(F.sum("cases").alias("cases"), type_shares.alias("profile"))
        .where(col("cases") >= min_cases)
    ).withColumn("features", array_to_vector(col("profile")))

    distinct_profiles = [
        row.profile
        for row in profiles_df.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) > num_clusters:
        model = _fit(profiles_df, num_clusters, seed)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        assigned_df = model.transform(profiles_df)
    else:
        centroids = sorted(distinct_profiles)
        centroid_index = (
            array_position(_centroids_to_literal(centroids), col("profile")) - 1
        )
        assigned_df = profiles_df.withColumn("prediction", centroid_index.cast("int"))

    centroid = _centroids_to_literal(centroids)[col("prediction")]
    squared_distance = sum(
        (col("profile")[i] - centroid[i]) ** 2 for i in range(len(CASE_TYPES))
    )
    cluster_id = col("prediction") + 1
    return assigned_df.select(
        AGENCY,
        "cases",
        cluster_id.alias("cluster"),
        sqrt(squared_distance).alias("distance"),
    )


def _fit(profiles_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed + attempt, maxIter=_MAX_ITERATIONS
        ).fit(profiles_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {_MAX_FIT_ATTEMPTS} starts"
    )


def _centroids_to_literal(centroids: list[list[float]]) -> Column:
    return lit(centroids).cast("array<array<double>>")
