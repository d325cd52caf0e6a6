import os
import random
import struct
from pathlib import Path
from unittest import mock

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from casemart.llm import queries
from casemart.llm.piece_lattice import Lattice
from casemart.llm.piece_model import DEFAULT_MODEL_FILE, load_piece_model
from casemart.llm.sentence_pieces import decode, encode, encode_checked
from casemart.llm.tables import read_corpus_table
from tests.llm import corpora
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def model_file():
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))


def assert_matches_sentencepiece(spark, model_file, rows):
    model = load_piece_model(model_file)
    reference = SentencePieceProcessor(model_file=model_file)
    actual = decode(
        encode(corpora.with_conflicting_columns(documents(spark, rows)), model), model
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        if row.text is None:
            assert row.token_ids is None and row.decoded is None
        else:
            assert row.token_ids == reference.encode(row.text)
            assert row.decoded == reference.decode(row.token_ids)


def make_random_documents(alphabet, count=400):
    rng = random.Random(0)
    return [(i, "".join(rng.choices(alphabet, k=i % 50))) for i in range(count)]


def test_bpe_model_matches_sentencepiece_on_edge_cases(spark, model_file):
    alphabet = [*"aeinrst   \n.=-1é▁梦𝔘\u0301", " " * 7, "the", "<s>", "<0x41>", "ing"]
    assert_matches_sentencepiece(
        spark,
        model_file,
        corpora.make_edge_case_documents() + make_random_documents(alphabet),
    )


def test_unigram_model_matches_sentencepiece(spark, tmp_path):
    def serialize_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, kind=1):
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    rng = random.Random(0)
    texts = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=i % 4 + 1))
        for i in range(80)
    }
    pieces = [
        serialize_piece(text, -rng.randint(4, 40) / 4)
        for text in sorted({*texts, *"▁abc"})
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join([serialize_piece("<unk>", 0, kind=2), *pieces]))
    assert_matches_sentencepiece(spark, str(path), make_random_documents("aaabbcc  ?é"))

    path.write_bytes(path.read_bytes() + serialize_piece("<mask>", 0, kind=4))
    with pytest.raises(ValueError, match="not supported"):
        load_piece_model(str(path))


def test_model_with_normalization_rules_matches_sentencepiece(
    spark, model_file, tmp_path
):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    # Settings appended to a model file override the earlier ones.
    path = tmp_path / "folding.model"
    path.write_bytes(
        Path(model_file).read_bytes() + normalizer.serialized_model_proto()
    )
    assert load_piece_model(str(path)).normalizing_file
    rows = [
        (None, None),
        *make_random_documents([*"aeTS   \n\tﬁ①Ａ½▁梦\u0301\u00a0\u200b", "The"]),
    ]
    assert_matches_sentencepiece(spark, str(path), rows)


def test_each_trie_node_is_computed_once():
    lattice = Lattice(load_piece_model())
    words = sorted([" station", " stationary", " stations", " state", " tea"])
    with mock.patch.object(lattice, "_step", wraps=lattice._step) as step_spy:
        list(lattice.segment(words))
    assert step_spy.call_count == len(
        {word[: i + 1] for word in words for i in range(len(word))}
    )


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, sample_dir, model_file
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    columns = (
        queries.piece_encodings(spark, sample_dir)
        .join(docs, "doc_id")
        .toArrow()
        .to_pydict()
    )
    assert columns["token_ids"] == SentencePieceProcessor(model_file=model_file).encode(
        columns["text"]
    )
    assert columns["n_tokens"] == list(map(len, columns["token_ids"])) and all(
        columns["round_trip"]
    )


def test_cached_words_encode_correctly_across_batches(spark, model_file):
    rng = random.Random(0)
    texts = [
        None if i % 7 == 0 else corpora.random_prose(rng, i % 3 * 2000)
        for i in range(600)
    ]
    encoded = encode_checked(
        documents(spark, list(enumerate(texts)), 1), load_piece_model()
    )
    columns = encoded.where("text IS NOT NULL OR NOT round_trip").toArrow().to_pydict()
    assert columns["token_ids"] == SentencePieceProcessor(model_file=model_file).encode(
        columns["text"]
    )
    assert all(columns["round_trip"])


def test_decode_handles_special_and_invalid_token_ids(spark):
    ids = "array(1, 272, 2), array(0, NULL, -1, 99999), array(258), array(), NULL"
    df = spark.sql(f"SELECT explode(array({ids})) AS token_ids")
    texts = [row.decoded for row in decode(df, load_piece_model()).collect()]
    assert texts == ["the", " ⁇ " * 4, "\ufffd", "", None]


def test_empty_table(spark):
    assert encode_checked(documents(spark, []), load_piece_model()).count() == 0
