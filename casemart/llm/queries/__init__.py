"""Queries that run each corpus operator on a full table with standard settings.

Each is called as `query(spark, data_dir)`; the tables are described in `casemart.llm.tables`. Where
SQL can express a result, a DuckDB `.sql` file in this package serves as the reference for tests.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from casemart.llm import secret_scan, sentence_pieces, toxicity
from casemart.llm.examples.licenses import labelled_paragraphs, license_templates
from casemart.llm.examples.tokens import labelled_tokens
from casemart.llm.examples.urls import labelled_urls
from casemart.llm.jaccard_join import jaccard_components
from casemart.llm.license_scan import scan_licenses, train_license_model
from casemart.llm.nearest_neighbours import nearest_neighbours
from casemart.llm.piece_model import load_piece_model
from casemart.llm.quality_rules import evaluate_quality
from casemart.llm.source_mixing import cyclic_weights, mix_sources
from casemart.llm.substring_dedup import remove_duplicate_spans
from casemart.llm.tables import read_corpus_table
from casemart.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, train_url_model
from casemart.llm.words import extract_words
from casemart.operators.sizing import repartition_if_small

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def equivalent_sql(name: str) -> str:
    """Read the DuckDB reference SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures and whether it passes all quality rules.

    `base_failed` flags documents with under 20 words or over 30% of words in repeated passages.
    """
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_words = col("n_words")
    base_failed = (n_words < 20) | (100 * col("n_repeat_words") > 30 * n_words)
    evaluated_df = evaluate_quality(_read_documents(spark, data_dir), report=measures)
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; report removals and a digest of the rest."""
    digest = sha2(concat_ws(" ", extract_words(col("text"))), 256).alias("kept_sha256")
    deduped_df = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    return deduped_df.select("doc_id", "n_words", "n_removed", digest, "repeats")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 20 == 0), k=20
    ).neighbours


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity of 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9, count_links=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked by `URL_RULES`, falling back to the starter model."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, train_url_model(labelled_urls(spark)), URL_RULES).drop(
        "url"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the notices it was detected from."""
    model = train_license_model(labelled_paragraphs(spark), license_templates())
    return scan_licenses(_read_documents(spark, data_dir), model).select(
        "doc_id", "license", "notices"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as `kind:start:end`, with counts and a digest of regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", entries)

    kinds = secret_scan.PATTERN_KINDS
    model = secret_scan.train_secret_model(labelled_tokens(spark))
    return secret_scan.find_secrets(_read_documents(spark, data_dir), model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    encoded_df = sentence_pieces.encode_checked(
        _read_documents(spark, data_dir), load_piece_model()
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding a 25% `held_out` split from the training labels."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored_df = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word usage per document when sources are weighted 1, 2, 3, 1, ... in name order."""
    return mix_sources(
        _read_documents(spark, data_dir, "source"), cyclic_weights
    ).usage()


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *more
    )
