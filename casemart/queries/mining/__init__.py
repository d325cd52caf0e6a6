"""Approximate aggregation, sampling, similarity and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from casemart.analytics import estimates, search, similarity
from casemart.learning import classifier, clusters, forecast, topics
from casemart.operators.cleaning import clean
from casemart.queries.landing import csv_scan
from casemart.schema import AGENCY, PROMPT, SUBJECT, TYPE
from casemart.session import run_concurrently
from casemart.sources.csv_reader import RECORD_KEY
from casemart.sources.dataset import read_published_star, raw_cases
from casemart.sources.tables import replace_table
from casemart.workspace import new_scratch_path


def approx_kpis_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case, agency and subject counts, per case type and overall."""
    return estimates.kpis_by_type(raw_cases(spark, data_dir))


def approx_frequent_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects that appear in at least 0.2% of published cases, using bounded memory."""
    return estimates.frequent_subjects(read_published_star(spark, data_dir).fact)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles of the four free-text columns by case type."""
    return estimates.text_length_quantiles(raw_cases(spark, data_dir))


def approx_rolling_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily subject sketches and compute daily and rolling 30-day estimates from them."""
    sketches = estimates.daily_subject_sketches(read_published_star(spark, data_dir))
    stored_sketches = replace_table(
        sketches, new_scratch_path(spark, "summary"), "daily_subjects.parquet"
    )
    return estimates.rolling_subjects(stored_sketches)


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 42
) -> DataFrame:
    """Return a reproducible stratified random sample with the same size for each case type."""
    return search.sample_per_type(read_published_star(spark, data_dir), size, seed)


def similar_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's three nearest neighbors by case subject similarity."""
    return similarity.similar_agencies(read_published_star(spark, data_dir))


def agency_subject_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agencies into policy areas: connected components of the subject similarity graph."""
    return similarity.subject_communities(read_published_star(spark, data_dir))


def agency_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the agency name variants that remain after cleaning to a canonical name."""
    return similarity.agency_name_groups(raw_cases(spark, data_dir))


def top_agencies_across_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten canonical agencies by case count and the cases exact matching misses."""
    return similarity.top_canonical_agencies(raw_cases(spark, data_dir))


def type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a case type classifier and return its prediction for each raw row."""
    predictions = classifier.classify_types(
        raw_cases(spark, data_dir), new_scratch_path(spark, "types")
    )
    return predictions.withColumnRenamed("predicted", "predicted_type")


def agency_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an agency routing model and return its prediction for each raw row."""
    raw_df = raw_cases(spark, data_dir)
    output_dir = new_scratch_path(spark, "router")
    predictions = classifier.route_to_agencies(raw_df, output_dir)
    return predictions.withColumnRenamed("predicted", "predicted_agency").drop(
        "confidence"
    )


def case_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the type and agency models, then return predictions for uploaded records."""
    raw_df = raw_cases(spark, data_dir)
    model_dirs = {
        classifier.classify_types: new_scratch_path(spark, "types"),
        classifier.route_to_agencies: new_scratch_path(spark, "router"),
    }
    run_concurrently(spark, lambda train: train(raw_df, model_dirs[train]), model_dirs)
    scoring_df = clean(
        csv_scan(spark, data_dir).select(*RECORD_KEY, TYPE, AGENCY, PROMPT, SUBJECT)
    )
    return classifier.suggest(scoring_df, *model_dirs.values()).drop(PROMPT, SUBJECT)


def agency_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agencies into four clusters by their case type distribution."""
    return clusters.cluster_agencies(read_published_star(spark, data_dir))


def agency_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agency's daily case volume for the next four weeks."""
    return forecast.forecast_daily_cases(read_published_star(spark, data_dir))


def case_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from citizen-submitted text and count their cases by type and agency."""
    return topics.topic_counts(raw_cases(spark, data_dir))
