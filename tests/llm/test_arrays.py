"""The array code that runs inside tasks."""

import re
import subprocess
import sys
from functools import partial

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from waybill.llm.arrays import slice_by_size, hash_spans
from waybill.llm.shingles import whole_sets
from waybill.llm.substring_dedup import WordMatcher
from waybill.llm.text import normalize_letters, hash_words


def test_slices_keep_to_their_limit_except_for_one_large_item():
    sizes = np.array([2, 3, 0, 9, 1, 5])
    assert [sizes[part].tolist() for part in slice_by_size(sizes, 5)] == [
        [2, 3, 0],
        [9],
        [1],
        [5],
    ]


def test_spans_hash_alike_exactly_if_they_are_equal():
    data = np.random.default_rng(0).integers(2, size=400, dtype=np.uint8)
    starts, lengths = (
        grid.ravel() for grid in np.meshgrid(np.arange(380), np.arange(1, 21))
    )
    spans = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    hashes = hash_spans(data, starts, lengths)
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aé \t\r\x1c\xa0"), min_size=2))
def test_words_end_at_ascii_white_space_and_at_the_end_of_their_text(texts):
    expected = [len(re.findall("[^ \t-\r]+", text or "")) for text in texts[1:]]
    assert hash_words(pa.array(texts, pa.string())[1:]).lengths.tolist() == expected


def test_letters_are_lower_cased_and_keep_their_accents():
    rows = normalize_letters(pa.array(["Ça, 東é!", None, ""]))
    assert ["".join(map(chr, row)) for row in rows] == [" ça  東é  ", "", "  "]


def test_task_code_runs_where_the_package_is_not_installed(tmp_path):
    shipped = cloudpickle.dumps(
        (WordMatcher(2).symbols, partial(whole_sets, 5), pa.array(["a b c"]))
    )
    script = (
        "import pickle, sys; sys.modules['waybill'] = None; *functions, texts = pickle.load(sys.stdin.buffer); "
        "print([len(function(texts)) for function in functions])"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=shipped, cwd=tmp_path
        ).strip()
        == b"[1, 1]"
    )
