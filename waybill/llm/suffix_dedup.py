"""Byte-level substring deduplication using suffix arrays.

Spark groups candidate duplicate spans (see ``repeats``), and a suffix array is built for each group so that
equal strings are adjacent. Construction uses the non-recursive grouping algorithm from Baier,
"Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (2016).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mark_run_starts,
    sliding_uint64,
    concat_ranges,
    find_segments,
)
from waybill.llm.repeats import SPANS_TYPE, remove_repeats, find_repeated_symbols
from waybill.llm.text import make_struct_array

_LOW_HALF = np.uint64(0xFFFFFFFF)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return every row with ``kept_bytes`` (its deduplicated UTF-8 text) and the maximal ``removed_spans``.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also starts earlier, either in a
    document with a smaller id or in the same text. Substrings never span documents and are matched against the
    original input. The result is binary because a removed span may split a multi-byte character.

    Null text is treated as empty. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by hash. Rows with a null id are excluded from matching and keep all their
    bytes. Text is never truncated, and empty input produces an empty DataFrame.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    matcher = ByteMatcher(min_bytes)
    return remove_repeats(
        docs,
        matcher,
        matcher.cut,
        f"struct<kept_bytes: binary, removed_spans: {SPANS_TYPE}>",
    )


@dataclass(frozen=True)
class ByteMatcher:
    """Matches byte windows by anchoring on their minimizer (lowest-hash substring) and comparing in suffix order."""

    window: int
    symbol_type = np.uint8
    within_documents = True

    def symbols(self, texts: pa.Array) -> Ragged:
        return Ragged.of_bytes(texts)

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each window's anchor.

        Anchors are about a third of a window: long enough to be rare, but short enough to be shared by many windows.
        """
        anchor_length = max(8, self.window // 24 * 8)
        num_positions = len(symbols) - anchor_length + 1
        blocks = sliding_uint64(symbols).copy()
        min_keys = np.zeros(num_positions, np.uint64)
        for shift in range(0, anchor_length, 8):
            min_keys += blocks[shift : shift + num_positions]
            min_keys *= GOLDEN_GAMMA
        min_keys &= ~_LOW_HALF
        min_keys |= np.arange(num_positions, dtype=np.uint64)

        num_covered = 1
        num_candidates = self.window - anchor_length + 1
        while num_covered < num_candidates:
            shift = min(num_covered, num_candidates - num_covered)
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
            num_covered += shift
        return (min_keys & _LOW_HALF).view(np.int64), np.broadcast_to(
            anchor_length, min_keys.shape
        )

    def classes(self, groups: Ragged, starts: np.ndarray) -> np.ndarray:
        order = np.argsort(
            groups.offsets[groups.row_at(starts)] + suffix_ranks(groups)[starts]
        )
        windows = sliding_window_view(groups.values, self.window)[starts[order]]
        class_ids = np.zeros_like(order)
        class_ids[order[1:]] = np.cumsum((windows[1:] != windows[:-1]).any(axis=1))
        return class_ids

    def cut(self, texts: pa.Array, marks: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(texts)
        is_removed, spans = find_repeated_symbols(data.offsets, marks, self.window)
        return make_struct_array(
            kept_bytes=data.where(~is_removed).to_binary(), removed_spans=spans
        )


def suffix_ranks(texts: Ragged) -> np.ndarray:
    """Return each text's inverse suffix array: the rank, within that text, of the suffix starting at each byte."""
    groups = _SuffixGroups(texts)
    ranks = groups.emit(groups.refine())
    rows = texts.row_numbers()
    return ranks[np.arange(len(rows)) + rows + 1] - groups.floors[rows]


class _SuffixGroups:
    """Ordered suffix groups for a batch of texts. Each step is vectorized across all texts.

    Texts are delimited by sentinels that sort before any byte. ``order`` lists the suffixes by text and then
    by group, and a group's id is its start index in ``order``. Suffixes are initially grouped by their
    first byte.
    """

    def __init__(self, texts: Ragged):
        keys = np.insert(texts.row_numbers() * 256 + texts.values, texts.offsets, -1)
        self.is_sentinel = keys < 0
        self.floors = texts.offsets + len(texts.offsets)
        positions = np.arange(len(keys))

        self.order = np.argsort(keys)
        self.slot, self.group, self.group_end = (
            np.empty_like(positions) for _ in range(3)
        )
        self._place(self.order, positions, mark_run_starts(keys[self.order]))
        self.is_moving = np.zeros(len(keys), bool)

        # Doubly linked list of the suffixes in unprocessed groups. Each known prefix extends to the next node.
        self.before = positions - 1
        self.after = positions + 1

    def refine(self) -> list[tuple[np.ndarray, ...]]:
        """Process groups in descending order, splitting lower groups until each has a common Lyndon prefix.

        By the time a group is processed, all greater suffixes have been removed from the linked list. The
        neighbours of a run of its members are therefore their previous and next smaller suffixes, and the run
        extends the prefix of the previous one. Returns the per-step state needed by ``emit``.
        """
        steps = []
        lower_bounds = self.floors[:-1]
        ends = self.floors[1:]
        while (is_active := ends > lower_bounds).any():
            lower_bounds = lower_bounds[is_active]
            ends = ends[is_active]
            starts = self.group[self.order[ends - 1]]
            slots = concat_ranges(starts, ends - starts)
            members = np.sort(self.order[slots])
            predecessors = self.before[members]
            run_starts, run_lengths = find_segments(
                np.concatenate([[True], predecessors[1:] != members[:-1]])
            )
            run_ends = run_starts + run_lengths - 1
            previous_smaller = predecessors[run_starts]
            next_smaller = self.after[members[run_ends]]
            self.after[previous_smaller], self.before[next_smaller] = (
                next_smaller,
                previous_smaller,
            )

            remaining_repeats = np.repeat(run_ends, run_lengths) - np.arange(
                len(members)
            )
            steps.append(
                (
                    slots,
                    members,
                    remaining_repeats,
                    np.repeat(next_smaller, run_lengths),
                )
            )
            is_extended = ~self.is_sentinel[previous_smaller]
            self._promote(previous_smaller[is_extended], run_lengths[is_extended])
            ends = starts
        return steps

    def emit(self, steps: list[tuple[np.ndarray, ...]]) -> np.ndarray:
        """Process groups in ascending order and assign each suffix its final rank.

        Each member consists of repeats of the group's prefix followed by an already ranked suffix from a lower
        group. Members are sorted by ascending repeat count, with ties broken by the rank of that suffix.
        """
        ranks = np.zeros_like(self.order)
        for slots, members, remaining_repeats, next_smaller in reversed(steps):
            keys = (self.group[members] + remaining_repeats) * len(ranks) + ranks[
                next_smaller
            ]
            ranks[members[np.argsort(keys)]] = slots
        return ranks

    def _promote(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move suffixes with an extended prefix to new groups at the end of their old group, sorted by run length."""
        keys = self.group[suffixes] * len(self.order) + run_lengths
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        groups = self.group[suffixes]
        starts, move_counts = find_segments(mark_run_starts(groups))
        new_ends = self.group_end[groups[starts]] - move_counts
        self.group_end[groups[starts]] = new_ends
        target_slots = concat_ranges(new_ends, move_counts)

        self.is_moving[suffixes] = True
        displaced = self.order[target_slots]
        displaced = displaced[~self.is_moving[displaced]]
        self.is_moving[suffixes] = False
        free_slots = self.slot[suffixes]
        free_slots = free_slots[free_slots < np.repeat(new_ends, move_counts)]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self._place(suffixes, target_slots, mark_run_starts(keys))

    def _place(
        self, suffixes: np.ndarray, slots: np.ndarray, is_group_start: np.ndarray
    ) -> None:
        starts, sizes = find_segments(is_group_start)
        self.order[slots], self.slot[suffixes] = suffixes, slots
        self.group[suffixes] = np.repeat(slots[starts], sizes)
        self.group_end[slots[starts]] = slots[starts] + sizes
