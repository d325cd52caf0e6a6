"""Detect license notices with a trained paragraph classifier.

A logistic regression on a paragraph's unigrams and bigrams predicts a license family or none.
Probabilities are calibrated on a holdout set, and low-confidence predictions are left as unknown.
A prediction is confirmed if the paragraph also contains most of one of that family's templates.
The model size is bounded by the training sample, and scanning is a single pass with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, pmod, xxhash64

from casemart.llm import arrays
from casemart.llm.batches import with_computed_columns
from casemart.llm.frames import bounded_sample
from casemart.llm.logistic import (
    Sparse,
    fit_calibration,
    fit_logistic,
    log_softmax,
    sigmoid,
)
from casemart.llm.words import ngram_hashes, split_terms, valid_utf8_text

UNKNOWN = "unknown"

_HOLD_OUT_EVERY = 5
_NOTICES_SCHEMA = (
    "notices array<struct<start: bigint, end: bigint, family: string, probability: double, "
    "similarity: double, confirmed: boolean>>"
)


@dataclass(frozen=True)
class Template:
    """A notice's n-grams, weighted by inverse family frequency and normalized to sum to 1."""

    grams: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LicenseModel:
    """Classifier with one weight per class and `vocabulary` n-gram. The last class is "none"."""

    families: tuple[str, ...]
    templates: Mapping[str, Sequence[Template]]
    vocabulary: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)

    def propose(self, ngrams: np.ndarray, rows: np.ndarray, n_paragraphs: int) -> tuple:
        """Predict each paragraph's most likely family and its calibrated log odds."""
        features = _features(ngrams, rows, n_paragraphs, self.vocabulary)
        log_probs = log_softmax(features.times(self.weights) + self.biases[:, None])
        predictions = log_probs[:-1].argmax(axis=0)
        indices = np.arange(n_paragraphs)
        predicted_log_probs = log_probs[predictions, indices]
        log_probs[predictions, indices] = -np.inf
        slope, intercept = self.calibration
        return (
            predictions,
            slope * (predicted_log_probs - log_probs.max(axis=0)) + intercept,
        )

    def similarity(self, family: str, ngrams: np.ndarray) -> float:
        """Return the highest weighted coverage of any of the family's templates by `ngrams`."""
        coverages = (
            t.weights[np.isin(t.grams, ngrams)].sum()
            for t in self.templates.get(family, ())
        )
        return min(max(coverages, default=0.0), 1.0)


def train_license_model(
    labelled: DataFrame,
    templates: Mapping[str, Sequence[str]],
    max_examples: int = 20_000,
    max_features: int = 50_000,
    penalty: float = 0.1,
) -> LicenseModel:
    """Fit the classifier on at most `max_examples` rows of `text` and `family`.

    The keys of `templates` define the families; rows with any other or a null family are negative
    examples. Features are the `max_features` most frequent n-grams in the positive examples. A
    fifth of the texts is held out for calibration. With no examples, every prediction is unknown.
    """
    if not templates:
        raise ValueError("at least one licence family needs templates")
    families = tuple(templates)
    is_holdout = pmod(xxhash64("text"), lit(_HOLD_OUT_EVERY)) == 0
    sample = bounded_sample(
        labelled.select("text", "family"), ["text", "family"], max_examples
    )
    examples = sample.withColumn("held_out", is_holdout).toArrow()
    label = pc.index_in(examples["family"], pa.array(families)).fill_null(len(families))
    examples = examples.append_column("label", label)
    train = examples.filter(~pc.field("held_out"))
    holdout = examples.filter(pc.field("held_out"))

    ngrams, rows = _hash_ngrams(train["text"])
    labels = train["label"].to_numpy()
    unique_ngrams, counts = np.unique(
        ngrams[labels[rows] < len(families)], return_counts=True
    )
    vocabulary = unique_ngrams[np.argsort(-counts, kind="stable")[:max_features]]
    targets = np.eye(len(families) + 1)[:, labels]
    params = fit_logistic(
        _features(ngrams, rows, len(train), vocabulary), targets, penalty
    )
    model = LicenseModel(
        families, _build_weighted_templates(templates), vocabulary, *params
    )

    predictions, log_odds = model.propose(*_hash_ngrams(holdout["text"]), len(holdout))
    is_correct = predictions == holdout["label"].to_numpy()
    return replace(model, calibration=fit_calibration(log_odds, is_correct))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Add a `notices` column, and a `license` column with the first confirmed notice's family.

    A paragraph ends at a blank line or a line that ends a sentence, so wrapped lines stay together.
    It is a notice if its predicted family has a calibrated `probability` above `min_probability`,
    and is `confirmed` if its `similarity` to a template is at least `min_similarity`. `start` and
    `end` are zero-based code point offsets, with `end` exclusive.

    Texts with no confirmed notice, including null and empty texts, get the license "unknown". There
    is no limit on text length. Rows are scanned independently, so ids may be null or duplicated.
    Ties go to the first family. Existing columns with the output names are overwritten, and empty
    input returns an empty result.
    """

    def find_notices(texts: pa.Array) -> list[pa.Array]:
        paragraphs, text_offsets = _split_paragraphs(texts)
        ngrams, rows = _hash_ngrams(paragraphs)
        predictions, log_odds = model.propose(ngrams, rows, len(paragraphs))
        probability = sigmoid(log_odds)
        notice_indices = np.flatnonzero(probability > min_probability)

        families = [model.families[i] for i in predictions[notice_indices]]
        ngram_spans = map(
            slice,
            np.searchsorted(rows, notice_indices),
            np.searchsorted(rows, notice_indices, "right"),
        )
        similarity = np.array(
            [
                model.similarity(f, ngrams[span])
                for f, span in zip(families, ngram_spans)
            ]
        )
        char_offsets = arrays.counts_to_offsets(pc.utf8_length(paragraphs).to_numpy())
        text_starts = char_offsets[
            text_offsets[np.searchsorted(text_offsets, notice_indices, "right") - 1]
        ]
        notices = arrays.to_struct_list_array(
            np.searchsorted(notice_indices, text_offsets),
            start=char_offsets[notice_indices] - text_starts,
            end=char_offsets[notice_indices + 1] - text_starts,
            family=pa.array(families, pa.string()),
            probability=probability[notice_indices],
            similarity=similarity,
            confirmed=similarity >= min_similarity,
        )
        return [notices]

    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    family = coalesce(get(confirmed, 0)["family"], lit(UNKNOWN))
    return with_computed_columns(
        docs, valid_utf8_text(), _NOTICES_SCHEMA, find_notices
    ).withColumn("license", family)


def _split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all paragraphs, with trailing newlines preserved, and per-text offsets into them."""
    data, text_offsets = arrays.get_bytes_and_offsets(texts.fill_null(""))
    newlines = np.flatnonzero(data == ord("\n"))
    text_starts = text_offsets[np.searchsorted(text_offsets, newlines, "right") - 1]
    line_ends = np.maximum(
        newlines - 1 - (data[newlines - 1] == ord("\r")), text_starts
    )
    split_offsets = np.union1d(
        text_offsets, newlines[np.isin(data[line_ends], list(b".!?\n"))] + 1
    )
    return arrays.to_binary_array(data, split_offsets).view(
        pa.string()
    ), np.searchsorted(split_offsets, text_offsets)


def _hash_ngrams(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all unigrams and bigrams, and the row index of each."""
    words = split_terms(texts)
    unigrams = words.hashes()
    # The last word of a text starts no bigram, so use its unigram hash as a placeholder.
    bigrams = np.where(words.begins_run(2), ngram_hashes(unigrams, 2), unigrams)
    return np.column_stack([unigrams, bigrams]).ravel(), arrays.counts_to_row_indices(
        2 * words.counts
    )


def _features(
    ngrams: np.ndarray, rows: np.ndarray, n_rows: int, vocabulary: np.ndarray
) -> Sparse:
    """Build a binary feature matrix marking which vocabulary n-grams occur in each text."""
    columns = arrays.find_indices(ngrams, vocabulary)
    entries = arrays.distinct((rows << 32 | columns)[columns >= 0])
    return Sparse(entries >> 32, entries & 0xFFFFFFFF, 1.0, (n_rows, len(vocabulary)))


def _build_weighted_templates(
    templates: Mapping[str, Sequence[str]],
) -> dict[str, list[Template]]:
    ngrams_by_family = {
        family: [arrays.distinct(_hash_ngrams(pa.array([text]))[0]) for text in texts]
        for family, texts in templates.items()
    }
    family_vocabularies = [
        arrays.distinct(np.concatenate(ngram_sets))
        for ngram_sets in ngrams_by_family.values()
    ]
    unique_ngrams, family_counts = np.unique(
        np.concatenate(family_vocabularies), return_counts=True
    )

    def build_template(ngrams: np.ndarray) -> Template:
        inverse_frequency = 1 / family_counts[np.searchsorted(unique_ngrams, ngrams)]
        return Template(ngrams, inverse_frequency / inverse_frequency.sum())

    return {
        family: list(map(build_template, ngram_sets))
        for family, ngram_sets in ngrams_by_family.items()
    }
