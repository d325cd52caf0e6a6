"""Topic modeling on case text alone, without using the subject or agency.

Documents are clustered by cosine similarity of their word counts, so a topic is a set of
co-occurring words. Most of a letter to an agency is boilerplate: greetings, dates, thanks. Topical
words are upweighted by their burstiness: they are far more likely to recur within a document than
their overall frequency predicts (Church and Gale, "Poisson Mixtures", 1995). No stop word list is
needed. All words are used, and feature hashing bounds the model size.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from casemart.functions.text import words
from casemart.operators.cleaning import clean
from casemart.operators.lookup import lookup_join
from casemart.operators.ordering import top_rows
from casemart.operators.sizing import repartition_if_small
from casemart.schema import AGENCY, PROMPT, TYPE
from casemart.workspace import checkpoint_eagerly, materialize_to_parquet

# Topic ID for cases whose text has no words.
NO_TOPIC = 0

# Number of hashed word features.
FEATURES = 1 << 13

# Minimum weight for non-bursty words, and the smoothing prior added to every word's recurrence.
_BASE_WEIGHT = 0.05
_PRIOR_RECURRENCE = 0.002

# Maximum words per topic label, and each word's minimum weight relative to the top word.
_WORDS_IN_LABEL = 5
_MIN_LABEL_SHARE = 0.2

# Estimated memory per sparse vector and per entry, and the target partition size.
_VECTOR_BYTES = 100
_ENTRY_BYTES = 12
_PARTITION_BYTES = 32 << 20


@dataclass(frozen=True)
class TopicModel:
    """Hashed word weights and a k-means model, which is None if there are fewer than two topics."""

    weights: np.ndarray
    clusters: KMeansModel | None

    def assign(self, docs_df: DataFrame) -> DataFrame:
        """Add a 1-based `topic` from each row's `words`, or `NO_TOPIC` if it has no words."""
        empty_docs_df = docs_df.where(size("words") == 0).withColumn(
            "topic", lit(NO_TOPIC)
        )
        vectors_df = _with_vectors(_with_terms(docs_df), self.weights)
        if self.clusters:
            assigned_df = self.clusters.transform(vectors_df).withColumn(
                "topic", col("prediction") + 1
            )
        else:
            assigned_df = vectors_df.withColumn("topic", lit(1))
        return assigned_df.select(empty_docs_df.columns).union(empty_docs_df)


def topic_counts(raw_df: DataFrame, topics: int = 80, seed: int = 42) -> DataFrame:
    """Count `cases` by `topic`, type and agency, and label each topic with its top words.

    Each case is counted once. Cases with no words are counted under `NO_TOPIC`.
    """
    cases_df = clean(repartition_if_small(raw_df.select(TYPE, AGENCY, PROMPT)))
    tokens = words(coalesce(PROMPT, lit("")), shortest=1)
    docs_df = materialize_to_parquet(
        cases_df.select(TYPE, AGENCY, tokens.alias("words"))
    )
    model = train_topic_model(docs_df, topics, seed)
    assigned_df = model.assign(docs_df)
    counts_df = assigned_df.groupBy("topic", TYPE, AGENCY).agg(
        count("*").alias("cases")
    )
    labelled_df = lookup_join(
        counts_df,
        materialize_to_parquet(_build_topic_labels(assigned_df, model.weights)),
        ["topic"],
    )
    return labelled_df.select("topic", "topic_words", TYPE, AGENCY, "cases")


def train_topic_model(docs_df: DataFrame, topics: int, seed: int) -> TopicModel:
    """Train a topic model with at most `topics` clusters on the `words` of all rows."""
    weights = _word_weights(docs_df)
    hashed_df = _with_terms(docs_df).select("terms")
    vocab_hashes_df = hashed_df.select(
        xxhash64(sort_array(array_distinct(_feature_indices())))
    )
    topics = vocab_hashes_df.distinct().limit(topics).count()
    if topics < 2:
        return TopicModel(weights, None)
    vectors_df = _with_vectors(_repartition_if_oversized(hashed_df), weights).select(
        "features"
    )
    estimator = KMeans(k=topics, seed=seed, distanceMeasure="cosine", maxIter=10)
    return TopicModel(weights, estimator.fit(vectors_df))


def _repartition_if_oversized(hashed_df: DataFrame) -> DataFrame:
    """Repartition if any partition's vectors would exceed twice the target partition size.

    K-means holds a partition's vectors in one block, many times larger than the compressed size
    Spark uses to split a scan. Checkpointing preserves the new partitions, which a file scan would
    coalesce.
    """
    row_bytes = _VECTOR_BYTES + _ENTRY_BYTES * least(size("terms"), lit(FEATURES))
    partition_sizes_df = hashed_df.groupBy(spark_partition_id()).agg(
        F.sum(row_bytes).alias("bytes")
    )
    max_bytes, total_bytes = partition_sizes_df.agg(
        F.max("bytes"), F.sum("bytes")
    ).first()
    if max_bytes <= 2 * _PARTITION_BYTES:
        return hashed_df
    # Partition by row ID to avoid skew from duplicate documents, and sort by it to keep seeded
    # sampling deterministic.
    indexed_df = hashed_df.withColumn("place", monotonically_increasing_id())
    repartitioned_df = indexed_df.repartition(
        math.ceil(total_bytes / _PARTITION_BYTES), "place"
    )
    return checkpoint_eagerly(
        repartitioned_df.sortWithinPartitions("place").drop("place")
    )


def _word_weights(docs_df: DataFrame) -> np.ndarray:
    """Weight each hash bucket by its inverse document frequency times its log burstiness.

    Documents contribute equally regardless of length. Across documents, `tf_sums` sums the
    probability that one sampled word falls in the bucket, and `recurrences` the probability that
    two sampled words both do.
    """

    # Buckets are sorted per document, so a bucket's count is the offset between adjacent run starts.
    def get_run_start(bucket: Column, index: Column) -> Column:
        return when(~bucket.eqNullSafe(get("slots", index - 1)), index)

    doc_length = size("slots")
    term_count = coalesce(get("places", col("rank") + 1), doc_length) - col("place")
    tf = term_count / doc_length
    repeat_prob = (term_count - 1) / greatest(doc_length - 1, lit(1))
    bucket_stats = (
        _with_terms(docs_df)
        .select(sort_array(_feature_indices()).alias("slots"))
        .withColumn("places", array_compact(transform("slots", get_run_start)))
        .select("*", posexplode_outer("places").alias("rank", "place"))
        .groupBy(get("slots", "place"))
        .agg(count("*"), F.sum(tf), F.sum(tf * repeat_prob))
        .toArrow()
    )
    buckets, doc_freqs, tf_sums, recurrences = (
        column.to_numpy() for column in bucket_stats.columns
    )
    expected_recurrences = tf_sums**2 / tf_sums.sum()
    burstiness = (recurrences + _PRIOR_RECURRENCE) / (
        expected_recurrences + _PRIOR_RECURRENCE
    )
    weights = np.zeros(FEATURES)
    idf = np.log1p(tf_sums.sum() / doc_freqs)
    weights[buckets] = idf * np.maximum(np.log(burstiness), _BASE_WEIGHT)
    return weights


def _build_topic_labels(assigned_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Build each topic's `topic_words` label from the highest-weighted words in its documents."""
    bucket_weights = from_json(
        lit(json.dumps(weights.round(4).tolist())), "array<double>"
    )
    weight = count("*") * bucket_weights[_feature_index(F.hash("word"))]
    topic_words_df = assigned_df.select(
        "topic", explode(array_distinct("words")).alias("word")
    )
    weighted_df = topic_words_df.groupBy("topic", "word").agg(weight.alias("weight"))
    top_words = sort_array(collect_list(struct("position", "word")))["word"]
    return (
        top_rows(
            weighted_df, [desc("weight"), "word"], _WORDS_IN_LABEL, within=["topic"]
        )
        .withColumn(
            "share", col("weight") / F.max("weight").over(Window.partitionBy("topic"))
        )
        .where(col("share") >= _MIN_LABEL_SHARE)
        .groupBy("topic")
        .agg(array_join(top_words, ", ").alias("topic_words"))
    )


def _with_vectors(df: DataFrame, weights: np.ndarray) -> DataFrame:
    scaling_vector = Vectors.dense(weights)
    transformers = (
        HashingTF(numFeatures=FEATURES, inputCol="terms", outputCol="counts"),
        ElementwiseProduct(
            scalingVec=scaling_vector, inputCol="counts", outputCol="scaled"
        ),
        Normalizer(inputCol="scaled", outputCol="features"),
    )
    for transformer in transformers:
        df = transformer.transform(df)
    return df


def _with_terms(docs_df: DataFrame) -> DataFrame:
    terms = transform("words", lambda word: F.hash(word))
    return docs_df.where(size("words") > 0).withColumn("terms", terms)


def _feature_indices() -> Column:
    return transform("terms", _feature_index)


def _feature_index(term: Column) -> Column:
    """Return a term's `HashingTF` index. For integers, its hash matches Spark SQL's `hash`."""
    return pmod(F.hash(term), lit(FEATURES))
