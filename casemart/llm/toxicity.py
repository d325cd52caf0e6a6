"""Score toxicity with a k-nearest-neighbour vote over labelled examples.

Texts are represented as TF-IDF vectors over the words and stems associated with toxic examples.
With the full vocabulary, neighbours would match on topic rather than toxicity. Neighbour search is
exact and uses a broadcast block-max index of the examples, so scoring runs in a single pass without
a shuffle.

Plain cosine similarity cannot distinguish a rant from a long text that mentions the same word in
passing. Each term therefore has two dimensions, and its weight is rotated between them as its
density in the text decreases. Among examples with the same terms, those with a similar term density
rank nearest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, when, xxhash64

from casemart.llm import arrays
from casemart.llm.batches import split_batches, with_computed_columns
from casemart.llm.block_max import BlockMaxIndex, build_index, search
from casemart.llm.frames import bounded_sample
from casemart.llm.jaccard_join import jaccard_components
from casemart.llm.logistic import Sparse, fit_calibration, sigmoid
from casemart.llm.words import split_terms, valid_utf8_text
from casemart.workspace import materialize_to_parquet

THRESHOLD = 0.3

# Prefix lengths, in bytes, used as stems to group a word with its inflections and compounds.
_STEM_BYTES = (4, 6)

# Maximum rotation of a term's weight, reached at one occurrence per `_MAX_SPARSITY` words.
_MAX_ROTATION_ANGLE = np.pi / 4
_MAX_SPARSITY = 10_000

# Critical value at p = 0.001. A term's G statistic must reach it after subtracting log n, the
# Bayesian information criterion penalty for one extra parameter.
_MIN_EVIDENCE = 10.8

# The G-test is sufficient for any term, however rare, that is `_CLEAR_RATIO` times as common in
# toxic examples as in clean ones. Weaker terms must also explain `_MIN_GAIN` of the label entropy:
# on large samples, the test alone accepts common words of any language with a slightly higher
# toxicity rate.
_CLEAR_RATIO = 2
_MIN_GAIN = 0.005

# Jaccard threshold and shingle size for near-duplicate examples. The threshold is looser than for
# deduplication because texts that share half of their shingles are not independent evidence.
_NEAR_DUPLICATE_SIMILARITY = 0.5
_NEAR_DUPLICATE_WORDS = 5

# Sample weights are multiples of this, so they sum exactly in any order and term ranks are stable.
_SHARE_UNIT = 2.0**-32

# Weight of the prior vote for "clean", so that a few distant neighbours cannot decide the result.
_DOUBT = 5

_SCORES_SCHEMA = (
    "score double, predicted int, "
    "evidence array<struct<doc_id: bigint, toxic: boolean, similarity: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed `terms` (most informative first), their `idf`, and an index of labelled examples."""

    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: tuple[float, float]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Train on at most `max_examples` documents that have a `toxic` label (0 or 1) in `labels`.

    The vocabulary consists of the words and stems associated with toxic examples, with document
    frequencies computed over all `docs`. Near duplicates with the same label count as one example
    for feature selection, but each still votes. Votes are calibrated with leave-one-out scoring.
    Null ids and labels are skipped, identical texts are deduplicated, and conflicting labels
    resolve to 1. If there are no toxic examples, every text scores 0.
    """
    examples = _sample_examples(docs, labels, max_examples)
    terms = _build_vocabulary(examples)
    idf = _inverse_document_frequencies(docs, terms)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        vectors = _tfidf_vectors(texts, terms, idf)
        offsets = np.searchsorted(vectors.rows, np.arange(len(texts) + 1))
        return [
            arrays.to_list_array(part, offsets)
            for part in (vectors.columns, vectors.values)
        ]

    schema = "terms array<bigint>, weights array<double>"
    train_table = (
        with_computed_columns(examples, col("text"), schema, vectorize)
        .drop("text")
        .toArrow()
    )
    train_table = train_table.sort_by(
        [("doc_id", "ascending"), ("digest", "ascending")]
    )
    columns, weights = (
        train_table[name].combine_chunks() for name in ("terms", "weights")
    )
    vectors = Sparse(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        (len(train_table), 2 * len(terms)),
    )
    index = build_index(vectors)
    is_toxic = train_table["toxic"].to_numpy().astype(bool)
    calibration = _fit_calibration(index, vectors, is_toxic, n_neighbours)
    ids = train_table["doc_id"].to_numpy()
    return ToxicityModel(terms, idf, index, ids, is_toxic, n_neighbours, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (toxicity probability), `predicted` (1 if `score` >= `threshold`, else 0) and
    `evidence` (the voting neighbours, nearest first, with ties broken by smaller `doc_id`).

    Only `text` is used, so ids may be null or duplicated and identical texts get the same score. A
    text with no vocabulary terms, including a null or empty one, gets no evidence and the baseline
    score for zero toxic votes. There is no limit on text length. Existing columns with the output
    names are replaced, and empty input yields empty output.
    """
    terms, idf, k, (slope, intercept) = (
        model.terms,
        model.idf,
        model.neighbours,
        model.calibration,
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.index), model.ids, model.toxic)
    )

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        index, ids, is_toxic = broadcast_model.value
        neighbours, similarity = search(
            BlockMaxIndex(*index), _tfidf_vectors(texts, terms, idf), k
        )
        scores = sigmoid(
            slope * _toxic_vote_fraction(neighbours, similarity, is_toxic) + intercept
        )
        has_neighbour = neighbours >= 0
        evidence = arrays.to_struct_list_array(
            arrays.counts_to_offsets(has_neighbour.sum(axis=1)),
            doc_id=ids[neighbours[has_neighbour]],
            toxic=is_toxic[neighbours[has_neighbour]],
            similarity=similarity[has_neighbour],
        )
        return [
            pa.array(scores),
            pa.array((scores >= threshold).astype(np.int32)),
            evidence,
        ]

    return with_computed_columns(docs, valid_utf8_text(), _SCORES_SCHEMA, score_batch)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` predicts to be clean, with their columns unchanged."""
    temp_names = (
        name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)
    )
    renamed_docs = docs.toDF(*temp_names)
    clean_docs = score_toxicity(renamed_docs, model, threshold).where(
        col("predicted") == 0
    )
    return clean_docs.select(*renamed_docs.columns).toDF(*docs.columns)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = broadcast(bounded_sample(doc_labels, ["doc_id"], max_examples))
    texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text()).join(
        sample, "doc_id"
    )
    examples = materialize_to_parquet(
        texts.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .withColumn("digest", xxhash64("text"))
    )
    # A duplicate id can match several texts and push the sample over the limit.
    if examples.count() > max_examples:
        return materialize_to_parquet(
            bounded_sample(examples, ["digest"], max_examples)
        )
    return examples


def _word_and_stem_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and its stems, and the word offsets of each text.

    A word shorter than the stem length uses its full-word hash instead.
    """
    words = split_terms(texts)
    hashes = words.hashes()[:, None].repeat(1 + len(_STEM_BYTES), axis=1)
    for column, stem_bytes in enumerate(_STEM_BYTES, 1):
        has_stem = words.ends - words.starts >= stem_bytes
        stems = words._replace(
            starts=words.starts[has_stem], ends=words.starts[has_stem] + stem_bytes
        )
        hashes[has_stem, column] = ~stems.hashes()
    return hashes.view(np.int64), words.bounds


def _build_vocabulary(examples: DataFrame) -> np.ndarray:
    """Select informative words and stems, dropping those made redundant by a higher-ranked term."""
    examples = _with_sample_weights(examples)
    candidates = _select_toxic_terms(examples, _all_term_occurrences)
    non_redundant = _select_toxic_terms(
        examples, partial(_counted_term_occurrences, terms=candidates)
    )
    return candidates[np.isin(candidates, non_redundant)]


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add the sample weight `share`: 1/n for each of n near duplicates with the same label."""
    # Key on the digest because ids may not be unique.
    texts = examples.select(col("digest").alias("doc_id"), "text")
    components = jaccard_components(
        texts, _NEAR_DUPLICATE_WORDS, _NEAR_DUPLICATE_SIMILARITY, count_links=False
    )
    components = components.select(col("doc_id").alias("digest"), "component_id")
    members = examples.select("digest", "toxic").join(broadcast(components), "digest")
    group_keys = ["component_id", "toxic"]
    weight = F.round(1 / (F.count("*") * _SHARE_UNIT)) * _SHARE_UNIT
    weights = members.join(
        broadcast(members.groupBy(group_keys).agg(weight.alias("share"))), group_keys
    )
    return examples.join(
        broadcast(materialize_to_parquet(weights.select("digest", "share"))), "digest"
    )


def _all_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = _word_and_stem_hashes(texts)
    term_hashes, offsets = arrays.sort_unique_per_row(
        hashes.ravel(), offsets * hashes.shape[1]
    )
    return arrays.counts_to_row_indices(np.diff(offsets)), term_hashes


def _counted_term_occurrences(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts, _ = _term_counts(texts, terms)
    return counts.rows, terms[counts.columns]


def _select_toxic_terms(examples: DataFrame, get_occurrences: Callable) -> np.ndarray:
    """Select terms associated with the toxic label by the G-test, highest information gain first.

    `get_occurrences` returns the distinct (row, term) pairs for a batch of texts.
    """

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 4 << 20):
            rows, term_hashes = get_occurrences(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            terms = arrays.distinct(term_hashes)
            bins = 2 * arrays.find_indices(term_hashes, terms) + is_toxic
            sums = np.bincount(
                bins, batch["share"].to_numpy()[rows], 2 * len(terms)
            ).astype(float)
            yield pa.record_batch(
                {"term": terms, "toxic": sums[1::2], "clean": sums[::2]}
            )

    def total_entropy(n_toxic: Column, n_clean: Column) -> Column:
        """Return the label entropy for these class counts, multiplied by the total count."""
        parts = (
            when(n > 0, n * log((n_toxic + n_clean) / n)).otherwise(0)
            for n in (n_toxic, n_clean)
        )
        return sum(parts)

    totals = dict(examples.groupBy("toxic").sum("share").collect())
    total_toxic, total_clean = (lit(totals.get(label, 0.0)) for label in (True, False))
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    prior_entropy = total_entropy(total_toxic, total_clean)
    conditional_entropy = total_entropy(n_toxic, n_clean) + total_entropy(
        total_toxic - n_toxic, total_clean - n_clean
    )
    meets_ratio = n_toxic * total_clean >= _CLEAR_RATIO * n_clean * total_toxic
    gain = when(
        n_toxic * total_clean > n_clean * total_toxic,
        prior_entropy - conditional_entropy,
    )
    selected_terms = (
        examples.select("text", "toxic", "share")
        .mapInArrow(count_docs_per_term, "term bigint, toxic double, clean double")
        .groupBy("term")
        .agg(gain.alias("gain"), meets_ratio.alias("clear"))
        .where(2 * col("gain") >= _MIN_EVIDENCE + log(total_toxic + total_clean))
        .where(col("clear") | (col("gain") >= _MIN_GAIN * prior_entropy))
        .toArrow()
    )
    return selected_terms.sort_by([("gain", "descending"), ("term", "ascending")])[
        "term"
    ].to_numpy()


def _term_counts(texts: pa.Array, terms: np.ndarray) -> tuple[Sparse, np.ndarray]:
    """Return each text's term counts and word count. A word counts only for its top-ranked term."""
    hashes, offsets = _word_and_stem_hashes(texts)
    term_indices = arrays.find_indices(hashes.ravel(), terms).reshape(hashes.shape)
    matched_words = arrays.distinct(np.nonzero(term_indices >= 0)[0])
    columns = np.where(
        term_indices[matched_words] < 0, len(terms), term_indices[matched_words]
    ).min(axis=1)
    rows = np.searchsorted(offsets, matched_words, "right") - 1
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    shape = (len(texts), len(terms))
    return Sparse(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, shape), np.diff(
        offsets
    )


def _inverse_document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over the whole corpus."""

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total document count.
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in split_batches(batches, "text"):
            counts, _ = _term_counts(batch["text"], terms)
            np.add.at(doc_freqs, counts.columns, 1)
            doc_freqs[-1] += len(batch)
        nonzero_indices = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"term": nonzero_indices, "holders": doc_freqs[nonzero_indices]}
        )

    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_docs_per_term, "term bigint, holders bigint"
    )
    doc_freqs = np.zeros(len(terms) + 1)
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    return np.log((doc_freqs[-1] + 2) / (doc_freqs[:-1] + 1))


def _tfidf_vectors(texts: pa.Array, terms: np.ndarray, idf: np.ndarray) -> Sparse:
    """Build L2-normalized TF-IDF vectors with sublinear term frequency and two columns per term."""
    (rows, columns, counts, _), word_counts = _term_counts(texts, terms)
    weights = (1 + np.log(counts)) * idf[columns]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    angles = _MAX_ROTATION_ANGLE * np.minimum(
        np.log1p(word_counts[rows] / counts) / np.log1p(_MAX_SPARSITY), 1
    )
    return Sparse(
        rows.repeat(2),
        np.column_stack([2 * columns, 2 * columns + 1]).ravel(),
        np.column_stack([weights * np.cos(angles), weights * np.sin(angles)]).ravel(),
        (len(texts), 2 * len(terms)),
    )


def _toxic_vote_fraction(
    neighbours: np.ndarray, similarity: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the toxic fraction of the neighbour votes, each weighted by (cosine similarity)^4."""
    votes = similarity**4
    return (votes * np.append(is_toxic, False)[neighbours]).sum(axis=1) / (
        votes.sum(axis=1) + _DOUBT
    )


def _fit_calibration(
    index: BlockMaxIndex, vectors: Sparse, is_toxic: np.ndarray, k: int
) -> tuple[float, float]:
    """Fit the slope and intercept that map leave-one-out k-NN votes to the log odds of toxicity."""
    if not is_toxic.any():
        return 0.0, -np.inf
    neighbours, similarity = search(index, vectors, k + 1)
    is_excluded = neighbours == np.arange(len(neighbours))[:, None]
    is_excluded[:, -1] |= ~is_excluded.any(axis=1)
    return fit_calibration(
        _toxic_vote_fraction(neighbours, similarity * ~is_excluded, is_toxic), is_toxic
    )
