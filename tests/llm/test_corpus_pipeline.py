import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from casemart.llm.piece_model import DEFAULT_MODEL_FILE
from casemart.llm.tables import read_corpus_table
from casemart.workspace import materialize_to_parquet
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, random_prose, split_words
from tests.support import make_df


def write_corpus(spark, folder, rows, toxic_ids=()):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    corpora.with_conflicting_columns(docs).write.parquet(
        str(folder / "documents.parquet")
    )
    labels = [(row[0], int(row[0] in toxic_ids)) for row in rows[::2]]
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (i, random_prose(rng, 100), "large" if i % 4 else "small") for i in range(100)
    ]
    # The toxic word and the secret token are synthetic.
    clean[0] = (0, f"{clean[0][1]} token = 0123456789abcdef0123 end", "small")
    toxic = [(i, f"{random_prose(rng, 99)} grobnik", "large") for i in range(100, 140)]
    duplicates = [
        (200 + i, apply_random_edits(rng, clean[i][1], i % 2), "large")
        for i in range(1, 9)
    ]
    folder = write_corpus(spark, tmp_path, clean + toxic + duplicates, range(100, 140))

    docs = input_docs = read_corpus_table(spark, folder, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize_to_parquet(stage(spark, docs, folder))
        outputs[name] = sorted(
            docs.collect(), key=lambda row: (row.doc_id, row.n_chars)
        )

    assert [row[:3] for row in outputs["toxicity"]] == clean + duplicates
    assert [row[:3] for row in outputs["near_duplicates"]] == clean
    assert [row[:3] for row in outputs["secrets"][1:]] == clean[1:]
    assert outputs["secrets"][0].text.endswith(" [SECRET] end")
    word_counts = Counter(
        row.source for row in outputs["source_mix"] for _ in split_words(row.text)
    )
    assert word_counts == {"large": 3334, "small": 6668}
    assert all(
        row.n_chars == len(row.text)
        for row in outputs["secrets"] + outputs["source_mix"]
    )
    tokenizer = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    )
    decoded = [tokenizer.decode(row.token_ids) for row in outputs["sentence_pieces"]]
    assert sorted(decoded) == sorted(row.text for row in outputs["source_mix"])


@pytest.mark.parametrize(
    ("rows", "kept"), [([], 0), (corpora.make_edge_case_documents(), 8)]
)
def test_handles_empty_and_edge_case_corpora(spark, tmp_path, rows, kept):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert [row.round_trip for row in result.collect()] == [True] * kept
