"""Classifiers that predict a case's type or target agency from its text and subject."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    concat_ws,
    count,
    get,
    lit,
    when,
)

from casemart.analytics.dashboard import sum_cases_by
from casemart.functions.text import words
from casemart.operators.cleaning import clean, count_cleaned_variants
from casemart.operators.profile import value_counts
from casemart.operators.sizing import repartition_if_small
from casemart.schema import (
    AGENCY,
    CASE_ID,
    CASE_TYPES,
    PROMPT,
    SUBJECT,
    TYPE,
    require_columns,
)
from casemart.sources import files
from casemart.sources.tables import replace_table

log = logging.getLogger(__name__)

# Number of hashed word features. Limits the model size to 256 KB per label.
FEATURES = 1 << 15

# Hold out every fifth case for testing. Splitting by case ID keeps duplicates in the same split.
HOLD_OUT_EVERY = 5

MODEL_FOLDER = "model"
PREDICTIONS_TABLE = "predictions.parquet"
EVALUATION_FILE = "evaluation.json"


@dataclass(frozen=True)
class TextClassifier:
    """Bag-of-words Naive Bayes classifier over a case's text and subject.

    Labels are ordered by descending frequency. A classifier trained on empty data has no labels or
    model, and predicts null.
    """

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(cls, cases_df: DataFrame, label_col: str) -> "TextClassifier":
        """Train on all input rows to predict a low-cardinality label column."""
        label_counts = value_counts(cases_df, label_col).collect()
        labels = [
            row[label_col]
            for row in sorted(
                label_counts, key=lambda row: (-row.cases, row[label_col])
            )
        ]
        if not labels:
            return cls([], None)
        label_index = array_position(lit(labels), col(label_col)) - 1
        train_df = _with_features(cases_df).select(
            "_features", label_index.alias("label")
        )
        # Complement Naive Bayes (Rennie et al., 2003) avoids bias toward majority classes.
        estimator = NaiveBayes(
            featuresCol="_features", modelType="complement", smoothing=0.1
        )
        return cls(labels, estimator.fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a classifier written by `save`."""
        labels = json.loads(files.read_text(spark, files.child(path, "labels.json")))
        model = (
            NaiveBayesModel.load(files.child(path, "naive_bayes")) if labels else None
        )
        return cls(labels, model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to `path`, overwriting any existing one."""
        if self.model:
            self.model.write().overwrite().save(files.child(path, "naive_bayes"))
        files.write_text(
            spark, files.child(path, "labels.json"), [json.dumps(self.labels)]
        )

    def predict(self, cases_df: DataFrame) -> DataFrame:
        """Add the `predicted` label and its `confidence` score (0 to 1) to each case."""
        if not self.model:
            column_types = {"predicted": "string", "confidence": "double"}
            return cases_df.withColumns(
                {name: lit(None).cast(column_types[name]) for name in column_types}
            )
        return self.model.transform(_with_features(cases_df)).select(
            *cases_df.columns,
            get(lit(self.labels), col("prediction").cast("int")).alias("predicted"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )


def classify_types(raw: DataFrame, output_dir: str) -> DataFrame:
    """Train on the five official case types and score every row; see `train_and_score`."""
    return train_and_score(raw, TYPE, list(CASE_TYPES), output_dir)


def route_to_agencies(raw: DataFrame, output_dir: str, one_in: int = 200) -> DataFrame:
    """Train on the frequent agencies and score every row; see `train_and_score`.

    An agency is frequent if it accounts for at least `1 / one_in` of the rows that have an agency.
    """
    agency_counts_df = sum_cases_by(
        count_cleaned_variants(raw, AGENCY).where(col(AGENCY) != ""), AGENCY
    )
    is_frequent = col("cases") * one_in >= agency_counts_df.agg(F.sum("cases")).scalar()
    frequent_agencies = [
        row[AGENCY] for row in agency_counts_df.where(is_frequent).collect()
    ]
    return train_and_score(raw, AGENCY, frequent_agencies, output_dir)


def train_and_score(
    raw: DataFrame, label_col: str, classes: list[str], output_dir: str
) -> DataFrame:
    """Train on rows whose cleaned `label_col` is in `classes` and return predictions for all rows.

    The `role` column holds each row's split: train, test or unlabelled. The model, predictions and
    test accuracy are saved to `output_dir`.
    """
    spark = raw.sparkSession
    require_columns(raw, [CASE_ID, label_col, PROMPT, SUBJECT], "training")
    cases_df = clean(
        repartition_if_small(raw.select(CASE_ID, label_col, PROMPT, SUBJECT))
    )
    cases_df = cases_df.withColumn("role", _assign_split(col(label_col).isin(classes)))
    classifier = TextClassifier.fit(cases_df.where(col("role") == "train"), label_col)
    classifier.save(spark, files.child(output_dir, MODEL_FOLDER))
    scored_df = classifier.predict(cases_df).select(
        CASE_ID, label_col, "role", "predicted", "confidence"
    )
    predictions_df = replace_table(scored_df, output_dir, PREDICTIONS_TABLE)

    metrics = _evaluate(predictions_df, label_col, next(iter(classifier.labels), None))
    files.write_text(
        spark, files.child(output_dir, EVALUATION_FILE), [json.dumps(metrics)]
    )
    log.info("%s classifier: %s", label_col, metrics)
    return predictions_df


def suggest(raw: DataFrame, type_model_dir: str, router_dir: str) -> DataFrame:
    """Add the `suggested_type`, its `confidence` and the `suggested_agency` to each raw row.

    The models are loaded from the output directories of `classify_types` and `route_to_agencies`.
    """
    type_classifier, router = (
        TextClassifier.load(raw.sparkSession, files.child(directory, MODEL_FOLDER))
        for directory in (type_model_dir, router_dir)
    )
    routed_df = (
        router.predict(raw).drop("confidence").withColumnRenamed("predicted", "_agency")
    )
    return type_classifier.predict(routed_df).select(
        *raw.columns,
        col("predicted").alias("suggested_type"),
        "confidence",
        col("_agency").alias("suggested_agency"),
    )


def _assign_split(is_labelled: Column) -> Column:
    is_holdout = col(CASE_ID) % HOLD_OUT_EVERY == 0
    return when(is_labelled, when(is_holdout, "test").otherwise("train")).otherwise(
        "unlabelled"
    )


def _with_features(cases_df: DataFrame) -> DataFrame:
    distinct_words = array_distinct(words(concat_ws(" ", PROMPT, SUBJECT)))
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_features", numFeatures=FEATURES
    )
    return hashing_tf.transform(cases_df.withColumn("_words", distinct_words))


def _evaluate(
    predictions_df: DataFrame, label_col: str, majority_label: str | None
) -> dict:
    def compute_accuracy(prediction: Column) -> Column:
        return avg((prediction == col(label_col)).cast("int"))

    metrics_df = predictions_df.where(col("role") == "test").agg(
        count("*").alias("test_rows"),
        compute_accuracy(col("predicted")).alias("accuracy"),
        compute_accuracy(lit(majority_label)).alias("commonest_label_accuracy"),
    )
    return metrics_df.first().asDict()
