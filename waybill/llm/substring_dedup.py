"""Cross-document substring deduplication using recompression.

Recompression (Jez, "Faster Fully Compressed Pattern Matching by Recompression", 2015) alternates between block
compression, which replaces each run of equal symbols with a new symbol, and pair compression, which replaces
each pair of a "left" and a "right" symbol. Equal substrings get the same symbols except near their boundaries.

A symbol's id and left/right assignment are hashes of its content, so they are consistent across tasks and no
round has to shuffle the corpus to build a shared dictionary. Spark shuffles only one high-level symbol per window
to find candidate duplicates (see ``repeats``), which are verified by compressing each window to a single symbol.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mark_run_starts,
    mix64,
    concat_ranges,
    find_segments,
)
from waybill.llm.repeats import SPANS_TYPE, remove_repeats, find_repeated_symbols
from waybill.llm.text import make_struct_array, hash_words, word_spans

# Limit a symbol's context to this fraction of the window size, so that windows still have interior symbols.
_CONTEXT_SHARE = 2 / 3
_UNCLAIMED = np.iinfo(np.int64).max


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove word sequences that also appear in an earlier document.

    Returns every row with ``n_words``, ``kept_text`` (the remaining words, joined by spaces) and
    ``removed_spans`` (measured in words).

    Text is split on ASCII whitespace, and words are compared by 64-bit hash without normalization. A word is
    removed if it is part of ``window`` consecutive words that also appear in a document with a smaller id.
    Windows are matched against the original input, and duplicates within a document are kept.

    Null or empty text has no words. Rows with the same id are all returned and are not deduplicated against
    each other. Rows with a null id are excluded from matching and keep all their words. Text is never
    truncated, and empty input produces an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    matcher = WordMatcher(window)
    return_type = (
        f"struct<n_words: bigint, kept_text: string, removed_spans: {SPANS_TYPE}>"
    )
    return remove_repeats(docs, matcher, matcher.cut, return_type)


@dataclass(frozen=True)
class CompressionRound:
    """The output symbols of one round. Each replaces ``sizes`` input symbols starting at index ``heads``.

    ``first_seen`` and ``last_seen`` bound the input symbols that each output symbol depends on: those it
    replaces, plus any neighbour that could have been merged with them.
    """

    names: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray
    first_seen: np.ndarray
    last_seen: np.ndarray


def compress(
    symbols: np.ndarray, round_number: int, is_string_start: np.ndarray | bool = False
) -> CompressionRound:
    """Compress runs if ``round_number`` is odd and pairs if it is even, without crossing string boundaries."""
    salt = np.uint64(round_number)
    if round_number % 2:
        heads, sizes = find_segments(mark_run_starts(symbols) | is_string_start)
        merged = np.flatnonzero(sizes > 1)
        hash_operand = sizes[merged].astype(np.uint64)
        first_seen, last_seen = heads - 1, heads + sizes
    else:
        is_left = mix64(symbols + salt).view(np.int64) < 0
        is_pair_end = np.concatenate([[False], is_left[:-1] & ~is_left[1:]])
        heads, sizes = find_segments(~is_pair_end | is_string_start)
        merged = np.flatnonzero(sizes > 1)
        hash_operand = symbols[heads[merged] + 1]
        last_seen = heads + is_left[heads]
        first_seen = last_seen - 1
    compressed = symbols[heads]
    compressed[merged] = mix64(
        mix64(compressed[merged] - salt) + hash_operand * GOLDEN_GAMMA
    )
    return CompressionRound(compressed, heads, sizes, first_seen, last_seen)


@dataclass(frozen=True)
class WordMatcher:
    """Matches word windows by anchoring on a high-level interior symbol and comparing their root symbols."""

    window: int
    symbol_type = np.uint64
    within_documents = False

    def symbols(self, texts: pa.Array) -> Ragged:
        return hash_words(texts)

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each window's anchor.

        A symbol is interior to a window if the window contains its context (the words it depends on).
        The anchor is the context of the interior symbol with the smallest id, taking the leftmost on ties.
        In the rare case that a window has no interior symbol, the whole window is the anchor.
        """
        symbol_ids = symbols
        context_start = np.arange(len(symbols))
        context_end = context_start + 1
        for round_number in range(
            1, _max_rounds_for_context(self.window * _CONTEXT_SHARE) + 1
        ):
            compressed = compress(symbol_ids, round_number)
            symbol_ids = compressed.names
            context_start = np.append(context_start, -self.window)[
                compressed.first_seen
            ]
            context_end = np.append(context_end, len(symbols) + self.window)[
                compressed.last_seen
            ]

        window_starts = np.arange(len(symbols) - self.window + 1)
        first_window = np.maximum(context_end - self.window, 0)
        window_counts = np.maximum(
            np.minimum(context_start, window_starts[-1]) - first_window + 1, 0
        )
        packed_keys = (symbol_ids >> 33 << 32).view(np.int64) | np.arange(
            len(symbol_ids)
        )
        min_keys = np.full(len(window_starts), _UNCLAIMED)
        np.minimum.at(
            min_keys,
            concat_ranges(first_window, window_counts),
            np.repeat(packed_keys, window_counts),
        )
        has_interior = min_keys != _UNCLAIMED
        anchor_indices = (min_keys & 0xFFFFFFFF) * has_interior
        return (
            np.where(has_interior, context_start[anchor_indices], window_starts),
            np.where(
                has_interior, (context_end - context_start)[anchor_indices], self.window
            ),
        )

    def classes(self, groups: Ragged, starts: np.ndarray) -> np.ndarray:
        windows = Ragged.of_spans(
            groups.values, starts, np.full_like(starts, self.window)
        )
        symbols = windows.values
        window_ids = windows.row_numbers()
        root_symbols = np.empty(len(starts), np.uint64)
        for round_number in count(1):
            compressed = compress(symbols, round_number, mark_run_starts(window_ids))
            symbols = compressed.names
            window_ids = window_ids[compressed.heads]
            is_window_start = mark_run_starts(window_ids)
            is_root = is_window_start & np.append(is_window_start[1:], True)
            root_symbols[window_ids[is_root]] = symbols[is_root]
            if is_root.all():
                return root_symbols
            symbols = symbols[~is_root]
            window_ids = window_ids[~is_root]

    def cut(self, texts: pa.Array, marks: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(texts)
        starts, lengths, offsets = word_spans(data)
        is_removed, spans = find_repeated_symbols(offsets, marks, self.window)
        kept_indices = np.flatnonzero(~is_removed)
        boundaries = np.append(
            np.column_stack([starts, starts + lengths]), len(data.values)
        )
        words = Ragged(data.values, boundaries).to_binary().take(2 * kept_indices)
        word_lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(kept_indices, offsets), pa.int32()), words
        )
        kept_text = pc.binary_join(word_lists, b" ").view(pa.string())
        return make_struct_array(
            n_words=np.diff(offsets), kept_text=kept_text, removed_spans=spans
        )


def _max_rounds_for_context(max_words: float) -> int:
    """Return the maximum number of rounds that keeps the mean context length within ``max_words``.

    Each pair compression round reduces the number of symbols by a quarter on average.
    """
    context_length = symbol_length = 1.0
    for round_number in count(1):
        context_length += 2 * symbol_length if round_number % 2 else symbol_length
        symbol_length *= 1 if round_number % 2 else 4 / 3
        if context_length > max_words:
            return round_number - 1
