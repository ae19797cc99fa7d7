"""Tests for byte- and word-level substring deduplication against a brute-force sliding-window reference."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_passthrough,
    generate_messy_corpus,
)
from tests.support import collect_row_counts
from waybill.llm.arrays import Ragged, mix64
from waybill.llm.substring_dedup import WordMatcher, compress, remove_repeated_words
from waybill.llm.suffix_dedup import ByteMatcher, remove_repeated_bytes, suffix_ranks


def brute_force_remove_repeats(rows, tokenize, window, within_documents):
    """Return the retained symbols and the removed spans for each distinct row."""
    first_occurrences, results = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0] or 0):
        symbols = tokenize(text or "")
        removed_mask = np.zeros(len(symbols), bool)
        for start in range(len(symbols) - window + 1 if doc_id is not None else 0):
            location = (doc_id, start) if within_documents else doc_id
            if (
                first_occurrences.setdefault(symbols[start : start + window], location)
                != location
            ):
                removed_mask[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(symbols)), removed_mask.__getitem__
            )
            if is_removed
        ]
        retained_symbols = [
            symbol
            for symbol, is_removed in zip(symbols, removed_mask)
            if not is_removed
        ]
        results[doc_id, text] = retained_symbols, [
            {"start": run[0], "length": len(run)} for run in runs
        ]
    return results


def split_words(text):
    return tuple(re.findall("[^ \t-\r]+", text))


@pytest.mark.parametrize("min_bytes", [100, 17])
def test_byte_dedup_matches_brute_force(spark, sql_settings, min_bytes):
    sql_settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": (
                50 if min_bytes == 100 else 10_000
            )
        }
    )
    rows = generate_messy_corpus()
    expected = brute_force_remove_repeats(
        rows, str.encode, min_bytes, within_documents=True
    )
    actual = collect_and_check_passthrough(
        remove_repeated_bytes(create_documents_df(spark, rows), min_bytes)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        assert (list(row["kept_bytes"]), row["removed_spans"]) == expected[
            row["doc_id"], row["text"]
        ]


@pytest.mark.parametrize("window", [13, 2])
def test_word_dedup_matches_brute_force(spark, window):
    rows = generate_messy_corpus(1)
    expected = brute_force_remove_repeats(
        rows, split_words, window, within_documents=False
    )
    actual = collect_and_check_passthrough(
        remove_repeated_words(create_documents_df(spark, rows), window)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        retained_words, spans = expected[row["doc_id"], row["text"]]
        assert (row["kept_text"], row["removed_spans"]) == (
            " ".join(retained_words),
            spans,
        )
        assert row["n_words"] == len(split_words(row["text"] or ""))


def test_texts_with_duplicate_doc_id_get_separate_results(spark):
    rows = [(1, "a b c"), (2, "x a b c"), (2, "a b c p q r"), (2, "p q r s")]
    result_df = remove_repeated_words(create_documents_df(spark, rows), window=3)
    assert collect_row_counts(result_df, "doc_id", "kept_text") == Counter(
        [(1, "a b c"), (2, "x"), (2, "p q r"), (2, "p q r s")]
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_and_check_passthrough(operator(create_documents_df(spark, []))) == []


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_ranks_sort_the_suffixes_of_each_text(texts):
    ragged = Ragged.of_bytes(pa.array(texts, pa.binary()))
    for text, ranks in zip(
        texts, Ragged(suffix_ranks(ragged), ragged.offsets), strict=True
    ):
        suffixes = sorted(text[start:] for start in range(len(text)))
        assert [suffixes[rank] for rank in ranks] == [
            text[start:] for start in range(len(text))
        ]


@pytest.mark.parametrize("matcher", [ByteMatcher(30), WordMatcher(13)])
@settings(deadline=None)
@given(data=st.data())
def test_window_anchor_is_independent_of_context(matcher, data):
    symbols = st.integers(0, data.draw(st.sampled_from([1, 3, 200])))
    window = data.draw(
        st.lists(symbols, min_size=matcher.window, max_size=matcher.window)
    )
    prefix, suffix = (data.draw(st.lists(symbols, max_size=20)) for _ in range(2))
    expected = matcher.anchors(np.array(window, matcher.symbol_type))
    starts, lengths = matcher.anchors(
        np.array(prefix + window + suffix, matcher.symbol_type)
    )
    assert (starts[len(prefix)] - len(prefix), lengths[len(prefix)]) == (
        expected[0][0],
        expected[1][0],
    )
    assert 0 <= expected[0][0] <= matcher.window - expected[1][0]


def test_compression_rounds_run_length_encode_and_shrink_by_a_quarter():
    runs = compress(np.array([7, 7, 8, 7, 7, 7, 8, 7, 7], np.uint64), 1)
    assert (
        list(runs.sizes) == [2, 1, 3, 1, 2]
        and runs.names[0] == runs.names[4] != runs.names[2]
    )
    assert len(
        compress(mix64(np.arange(4000, dtype=np.uint64)), 2).names
    ) == pytest.approx(3000, rel=0.03)
