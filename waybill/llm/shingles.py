"""Represent texts as sets of shingles (word n-grams), each stored as a 64-bit hash."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import (
    Ragged,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)
from waybill.llm.text import make_struct_array, hash_words

SUMMARY_TYPE = "struct<size: bigint, fingerprint: binary, screened: array<bigint>>"
FULL_SET_TYPE = "struct<shingles: array<bigint>, parities: array<bigint>>"

# Number of 64-bit words in a set's parity bitmap, which has one bit per hash bucket.
PARITY_WORDS = 16


def shingle_sets(words: int, texts: pa.Array) -> Ragged:
    """Return each text's sorted, distinct n-gram hashes (n = ``words``) after ASCII lowercasing.

    A text with fewer than ``words`` words yields one shingle, and a text with no words yields none.
    """
    tokens = hash_words(pc.ascii_lower(texts))
    lengths = np.minimum(tokens.lengths, words)
    counts = tokens.lengths - lengths + (lengths > 0)
    hashes = hash_spans(
        tokens.values, concat_ranges(tokens.starts, counts), np.repeat(lengths, counts)
    )
    shingles = Ragged(hashes.view(np.int64), lengths_to_offsets(counts))
    for row in shingles:
        row.sort()
    return shingles.where(
        mark_run_starts(shingles.values) | mark_run_starts(shingles.row_numbers())
    )


def set_summaries(words: int, share: float, texts: pa.Array) -> pa.Array:
    """Return each set's size, 128-bit fingerprint and shingles sampled from a fixed ``share`` of the hash space."""
    sets = shingle_sets(words, texts)
    fingerprints = [hashlib.md5(row, usedforsecurity=False).digest() for row in sets]
    sampled = sets.where(sets.values & 0xFFFF < round(share * 0x10000))
    return make_struct_array(
        size=sets.lengths,
        fingerprint=pa.array(fingerprints, pa.binary()),
        screened=sampled.to_lists(),
    )


def whole_sets(words: int, texts: pa.Array) -> pa.Array:
    """Return each full shingle set and a parity bitmap marking the buckets with an odd shingle count.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    sets = shingle_sets(words, texts)
    num_buckets = 64 * PARITY_WORDS
    counts = np.bincount(
        sets.row_numbers() * num_buckets + sets.values % num_buckets,
        minlength=len(sets) * num_buckets,
    )
    parities = Ragged(
        np.packbits(counts & 1).view(np.int64), np.arange(len(sets) + 1) * PARITY_WORDS
    )
    return make_struct_array(shingles=sets.to_lists(), parities=parities.to_lists())
