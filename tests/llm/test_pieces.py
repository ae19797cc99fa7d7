"""Tests for SentencePiece encoding and decoding, checked against the reference library."""

import copy
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_passthrough,
    generate_messy_corpus,
)
from tests.support import create_df, collect_rows
from waybill.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    TokenizerMismatch,
    decode_pieces,
    encode_pieces,
    tokenize,
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        " " * 17,
        "▁",
        "\n",
        "a",
        "a" * 12,
        "the",
        "ing",
        "é",
        "東京",
        "🦜",
        "<s>",
        "=" * 30,
    ]
)
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=30).map("".join)


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_library(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 3) | st.integers(120, 270) | st.integers(0, 31_999)),
        min_size=1,
    )
)
def test_decode_matches_reference_library_for_arbitrary_ids(model, library, lists):
    expected = [library.decode(ids) if ids else "" for ids in lists]
    assert model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == expected


def test_encode_raises_on_mismatch_with_reference_library(model):
    corrupted_model = copy.copy(model)
    corrupted_model._ranks = model._ranks.copy()
    corrupted_model._ranks[:-1] *= -1
    with pytest.raises(TokenizerMismatch):
        corrupted_model.encode(pa.array(["", "unbelievably thoughtful"]))


def test_decode_rejects_out_of_vocabulary_ids(model):
    with pytest.raises(ValueError):
        model.decode(pa.array([[5, model.size]]))


def test_tokenizes_documents_without_truncation(spark, model, library):
    rows = [*generate_messy_corpus(), (9000, "ab" * 50_000)]
    actual = collect_and_check_passthrough(
        tokenize(create_documents_df(spark, rows), model)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["piece_ids"], row["decoded_text"]) == (
            library.encode(row["text"] or ""),
            row["text"] or "",
        )
    assert (
        collect_and_check_passthrough(tokenize(create_documents_df(spark, []), model))
        == []
    )


def test_column_functions_round_trip_and_handle_invalid_utf8(spark, model):
    # The invalid UTF-8 byte is synthetic test data.
    df = create_df(
        spark, "data binary", [(b" two  spaces",), (b"broken \xff",), (None,)]
    ).coalesce(1)
    decoded = decode_pieces(encode_pieces(F.col("data").cast("string"), model), model)
    assert collect_rows(df.select(decoded)) == [(" two  spaces",), ("broken �",), ("",)]
