import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tallyframe.llm.frames import stage
from tallyframe.llm.piece_lattice import MODEL_FILE, load_lattice, max_plus_product
from tallyframe.llm.pieces import decode_tokens, encode_documents, with_verification
from tests.helpers import assert_same_rows, index_by_key, executed_plan, make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def load_reference_tokenizer():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    )


@pytest.fixture(scope="module")
def lattice(spark):
    return load_lattice(spark)


@pytest.mark.parametrize("chunk_chars", [32, 45, 16_384])
def test_chunked_encoding_matches_sentencepiece(spark, lattice, chunk_chars):
    rng = random.Random(chunk_chars)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a" * 701,
            " " * 203,
            "=" * 333 + "-" * 90,
            "ab" * 150,
            "😀漢字\n" * 60,
            "<s> a▁b " * 20,
        ),
        *(
            "".join(rng.choices(alphabet, k=400))
            for alphabet in ("ein", "a ", "the r\n", "é😀t")
        ),
        generate_text(1, 6000),
    ]
    rows = [*enumerate(texts), (None, "a" * 99), (7, "a" * 701), (7, "b" * 90)]
    docs_df = documents(spark, rows).withColumn("number", F.lit(0))
    encoded_rows = with_verification(
        encode_documents(docs_df, lattice, chunk_chars), lattice
    ).collect()
    tokenizer = load_reference_tokenizer()
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.restores) for row in encoded_rows],
        [
            (doc_id, tokenizer.encode(text or ""), "▁" not in (text or ""))
            for doc_id, text in rows
        ],
    )
    assert (
        max(row.n_chunks for row in encoded_rows)
        == (len(texts[-1]) + 1) // chunk_chars
        > 1
    )


def test_encoding_of_long_character_runs_matches_sentencepiece(spark, lattice):
    texts = [" " * 200_003, "x" + "-" * 150_000, "abc" * 70_000]
    encoded_df = encode_documents(documents(spark, enumerate(texts)), lattice)
    expected = load_reference_tokenizer().encode(texts)
    assert index_by_key(encoded_df, "doc_id", "token_ids") == dict(enumerate(expected))


def test_long_texts_are_chunked_and_shuffled_once(spark, lattice, large_data_plans):
    encoded_df = encode_documents(
        stage(documents(spark, [(1, generate_text(1, 100))])), lattice, 64
    )
    assert encoded_df.collect()[0].n_chunks > 1
    assert "ReusedExchange" in executed_plan(encoded_df)


def test_chunked_unigram_encoding_achieves_optimal_score(spark, tmp_path):
    # The synthetic scores are multiples of 1/256, so they sum without rounding error.
    rng = random.Random(5)
    proto = ModelProto.FromString(load_reference_tokenizer().serialized_model_proto())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randrange(512, 3072) / 256
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(proto.SerializeToString())
    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    unigram_lattice = load_lattice(spark, str(model_path))

    texts = [
        generate_text(2, 500),
        *EDGE_CASE_TEXTS,
        "a" * 301,
        " " * 203,
        "ab" * 90,
        "😀𠀀字\n" * 40,
    ]
    encoded_df = encode_documents(
        documents(spark, enumerate(texts)), unigram_lattice, 37
    )
    results_by_id = index_by_key(
        with_verification(encoded_df, unigram_lattice),
        "doc_id",
        "token_ids",
        "restores",
    )
    for doc_id, text in enumerate(texts):
        token_ids, round_trips = results_by_id[doc_id]
        assert round_trips
        assert sum(tokenizer.get_score(token_ids)) == sum(
            tokenizer.get_score(tokenizer.encode(text or ""))
        )
    assert (
        results_by_id[0][0]
        == tokenizer.encode(texts[0])
        != load_reference_tokenizer().encode(texts[0])
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, lattice):
    id_sequences = [
        [],
        [1, 272, 2],
        [0, 272],
        [259, 272],
        [229, 153, 272],
        [35, 272],
        [1, 1, 28705, 272],
        [2],
    ]
    ids_df = make_df(
        spark, "ids array<int>", [(token_ids,) for token_ids in [*id_sequences, None]]
    ).coalesce(1)
    tokenizer = load_reference_tokenizer()
    assert values(ids_df.select(decode_tokens("ids", lattice))) == [
        *(tokenizer.decode(token_ids) for token_ids in id_sequences),
        "",
    ]


def test_empty_input_returns_no_tokens(spark, lattice):
    assert encode_documents(documents(spark, []), lattice).collect() == []


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).choice([-np.inf, -3.0, -1.0], (3, 4, 4))
    assert np.array_equal(
        max_plus_product(max_plus_product(a, b), c),
        max_plus_product(a, max_plus_product(b, c)),
    )
