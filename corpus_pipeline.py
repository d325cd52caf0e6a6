"""A five-stage pipeline that converts raw documents to training tokens.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is a corpus folder as described in
`casemart.llm.tables`. Each stage consumes the full output of the previous one, and all but the last
preserve the input schema. See each stage's operator for how it handles nulls, duplicate rows and
other edge cases. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from casemart.llm.examples.tokens import labelled_tokens
from casemart.llm.jaccard_join import drop_near_duplicates
from casemart.llm.piece_model import load_piece_model
from casemart.llm.secret_scan import redact_secrets, train_secret_model
from casemart.llm.sentence_pieces import encode_checked
from casemart.llm.source_mixing import cyclic_weights, mix_sources
from casemart.llm.tables import read_corpus_table
from casemart.llm.toxicity import drop_toxic, train_toxicity_model
from casemart.operators.sizing import repartition_if_small
from casemart.session import build_session
from casemart.workspace import materialize_to_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    docs = repartition_if_small(docs)
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder, keeping all documents."""
    return _refresh_char_counts(
        redact_secrets(
            repartition_if_small(docs), train_secret_model(labelled_tokens(spark))
        )
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to word-count weights of 1, 2, 3, 1, ... in name order."""
    return _refresh_char_counts(mix_sources(docs, cyclic_weights).documents())


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and flag whether they round-trip."""
    return encode_checked(repartition_if_small(docs), load_piece_model()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("source_mix", mixed),
    ("sentence_pieces", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into training tokens."
    )
    parser.add_argument(
        "--input_path", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output_path", required=True, help="new folder for the tokens"
    )
    paths = parser.parse_args()
    run(build_session("corpus-pipeline"), paths.input_path).write.parquet(
        paths.output_path
    )
