"""Find every sliding window in a corpus that duplicates an earlier one, without shuffling the windows.

A matcher assigns each window an *anchor*: a span selected only by the window's content, so identical windows
have the same anchor at the same offset. Adjacent windows usually share an anchor and form a *segment*.

1. Drop segments with a unique anchor, since they contain no duplicates. This prunes most of the corpus.
2. Deduplicate identical segments, keeping the earliest, since every window in the others is a duplicate.
3. If an anchor has several distinct segments, shuffle their contents to one task for the matcher to compare.

No task holds more than ``MAX_VARIANTS`` distinct segments per anchor. Above that limit, the segments are
split into single-window segments with their own anchors, which are then deduplicated as in step 2.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    Ragged,
    mark_run_starts,
    mix64,
    concat_ranges,
    find_segments,
    slice_by_size,
    hash_spans,
)
from waybill.llm.documents import DOCUMENT_KEY, join_results, select_texts
from waybill.llm.text import PART_BYTES, chunked_udf, chunk_slices, make_struct_array
from waybill.operators.joins import null_safe_join
from waybill.sources.scratch import Scratch, stage

MAX_VARIANTS = 512
SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"

# Number of windows to compute anchors for at a time, sized to keep the arrays in the CPU cache.
_STEP = 1 << 16

_LOCATION_SCHEMA = "doc_id bigint, version int, start bigint, windows bigint"
_SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, anchor bigint, fingerprint bigint"


class Matcher(Protocol):
    """Strategy for converting texts to symbols and finding identical windows of ``window`` symbols."""

    window: int
    symbol_type: type
    within_documents: bool

    def symbols(self, texts: pa.Array) -> Ragged:
        """Convert each text to a sequence of symbols."""

    def anchors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each window's anchor in ``symbols``."""

    def classes(self, groups: Ragged, starts: np.ndarray) -> np.ndarray:
        """Return class ids for the windows at ``starts``. Identical windows within a group share an id."""


def remove_repeats(
    docs_df: DataFrame,
    matcher: Matcher,
    remove_fn: Callable[[pa.Array, pa.Array], pa.Array],
    return_type: str,
) -> DataFrame:
    """Find duplicate windows and add the fields returned by ``remove_fn(texts, marks)`` to ``docs_df``.

    Use ``find_repeated_symbols`` to interpret the marks.
    """
    texts_df = select_texts(docs_df).where(F.isnotnull("doc_id"))
    has_variants = F.col("variants") > 1
    with Scratch(docs_df.sparkSession, "repeats") as scratch:
        shared_df = scratch.stage(_find_shared_segments(texts_df, matcher))
        variant_counts_df = shared_df.groupBy("anchor").agg(
            F.count_distinct("fingerprint").alias("variants")
        )
        earliest_df = scratch.stage(
            null_safe_join(
                _deduplicate_segments(shared_df, matcher), variant_counts_df, ["anchor"]
            )
        )
        contents_df = scratch.stage(
            _deduplicate_segments(
                _with_contents(texts_df, earliest_df.where(has_variants), matcher),
                matcher,
            )
        )
        first_windows_df = _find_first_windows(contents_df.where(has_variants), matcher)
        for segments_df in (earliest_df, contents_df):
            first_windows_df = first_windows_df.union(
                segments_df.where(~has_variants).select(*first_windows_df.columns)
            )
        marks_df = (
            shared_df.select(*first_windows_df.columns, F.lit(False).alias("is_first"))
            .union(first_windows_df.withColumn("is_first", F.lit(True)))
            .repartition(*DOCUMENT_KEY)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set(F.struct("start", "windows", "is_first")).alias("marks"))
        )
        marks_df = stage(marks_df, "repeat-marks")
    return join_results(
        docs_df,
        marks_df,
        lambda results: chunked_udf(remove_fn, return_type)("text", results["marks"]),
    )


def find_repeated_symbols(
    offsets: np.ndarray, marks: pa.Array, window_size: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the symbols covered by duplicate windows, as a boolean mask and as ``SPANS_TYPE`` spans.

    ``offsets`` delimits the texts. A window is a duplicate if its anchor is shared and it is not a first occurrence.
    """
    doc_idx, (start, window_counts, is_first) = _flatten_structs(marks)
    start = start + offsets[doc_idx]
    covered = Ragged(np.zeros(offsets[-1], bool), offsets)
    covered.values[concat_ranges(start[~is_first], window_counts[~is_first])] = True
    covered.values[concat_ranges(start[is_first], window_counts[is_first])] = False
    starts, lengths, _ = covered.runs(covered.values)
    covered.values[
        concat_ranges(starts + lengths, np.full_like(starts, window_size - 1))
    ] = True

    starts, lengths, span_offsets = covered.runs(covered.values)
    spans = make_struct_array(
        start=starts - offsets[covered.row_at(starts)], length=lengths
    )
    return covered.values, pa.ListArray.from_arrays(
        pa.array(span_offsets, pa.int32()), spans
    )


def _find_shared_segments(texts_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    An anchor that repeats within a batch is already known to be shared. One of its segments stays unsalted
    to match other batches, and the rest are salted to avoid skew from passages common to many documents.
    Duplicate rows cause no skew either, as each batch reads them once. Rows are sorted so that a retried
    task builds the same batches and sends every segment to the same partition.
    """
    segments_df = texts_df.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        partial(_extract_salted_segments, matcher),
        f"{_SEGMENT_SCHEMA}, is_shared boolean, salt bigint",
    )
    is_shared = F.col("is_shared") | (
        F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    return (
        segments_df.withColumn("is_shared", is_shared)
        .where("is_shared")
        .drop("is_shared", "salt")
    )


def _deduplicate_segments(segments_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Keep the earliest occurrences of each segment. Spark prunes duplicates map-side before the shuffle."""
    order_cols = [*DOCUMENT_KEY, "start"] if matcher.within_documents else ["doc_id"]
    rank = F.rank().over(
        Window.partitionBy("anchor", "fingerprint").orderBy(*order_cols)
    )
    return (
        segments_df.withColumn("rank", rank)
        .where(F.col("rank") == 1)
        .drop("rank")
        .distinct()
    )


def _with_contents(
    texts_df: DataFrame, segments_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Add each segment's symbols as ``content``, or split it into windows if its anchor exceeds ``MAX_VARIANTS``."""
    segment_list = F.collect_list(
        F.struct("start", "windows", "anchor", "fingerprint", "variants")
    ).alias("wanted")
    return texts_df.join(
        segments_df.groupBy(*DOCUMENT_KEY).agg(segment_list), list(DOCUMENT_KEY)
    ).mapInArrow(
        partial(_extract_segment_contents, matcher),
        f"{_SEGMENT_SCHEMA}, variants bigint, content binary",
    )


def _find_first_windows(segments_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the runs of first-occurrence windows in ``segments_df``.

    Sorting keeps anchors with similar variant counts together, since the matcher processes them in lockstep.
    """
    sorted_df = segments_df.repartition("anchor").sortWithinPartitions(
        "variants", "anchor", *DOCUMENT_KEY, "start"
    )
    return sorted_df.mapInArrow(partial(_compare_segments, matcher), _LOCATION_SCHEMA)


def _extract_salted_segments(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(
            ~batch.select(DOCUMENT_KEY).to_pandas().duplicated().to_numpy()
        )
        segment_batches = [
            segments
            for chunk in chunk_slices(batch["text"])
            for segments in _extract_segments(matcher, batch[chunk])
        ]
        if segment_batches:
            table = pa.Table.from_batches(segment_batches)
            anchors = pd.Index(table["anchor"].to_numpy())
            salt = np.where(anchors.duplicated(), np.arange(len(anchors)), 0)
            table = table.append_column(
                "is_shared", [anchors.duplicated(keep=False)]
            ).append_column("salt", [salt])
            yield from table.to_batches()


def _extract_segments(
    matcher: Matcher, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield segments from a batch's concatenated texts, excluding windows that cross a document boundary."""
    symbols = matcher.symbols(batch["text"])
    overlap = matcher.window - 1
    boundaries = np.concatenate([symbols.offsets, symbols.offsets - overlap])
    for base in range(0, len(symbols.values) - overlap, _STEP):
        block = symbols.values[base : base + _STEP + overlap]
        anchor_starts, anchor_lengths = matcher.anchors(block)
        is_segment_start = mark_run_starts(anchor_starts) | mark_run_starts(
            anchor_lengths
        )
        is_segment_start[
            boundaries[
                (boundaries >= base) & (boundaries < base + len(is_segment_start))
            ]
            - base
        ] = True
        starts, window_counts = find_segments(is_segment_start)
        doc_idx = symbols.row_at(base + starts)
        in_bounds = base + starts + overlap < symbols.offsets[doc_idx + 1]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        doc_idx = doc_idx[in_bounds]
        yield _with_document_key(
            batch,
            doc_idx,
            start=base + starts - symbols.offsets[doc_idx],
            windows=window_counts,
            anchor=hash_spans(
                block, anchor_starts[starts], anchor_lengths[starts]
            ).view(np.int64),
            fingerprint=hash_spans(block, starts, window_counts + overlap).view(
                np.int64
            ),
        )


def _extract_segment_contents(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[chunk]
        for input_batch in batches
        for chunk in chunk_slices(input_batch["text"])
    ):
        symbols = matcher.symbols(batch["text"])
        doc_idx, (start, window_counts, anchor, fingerprint, variant_counts) = (
            _flatten_structs(batch["wanted"])
        )
        lengths = window_counts + matcher.window - 1

        unsplit_rows = np.flatnonzero(variant_counts <= MAX_VARIANTS)
        for rows in (
            unsplit_rows[chunk]
            for chunk in slice_by_size(lengths[unsplit_rows], PART_BYTES)
        ):
            content = Ragged.of_spans(
                symbols.values,
                symbols.offsets[doc_idx[rows]] + start[rows],
                lengths[rows],
            )
            yield _with_document_key(
                batch,
                doc_idx[rows],
                start=start[rows],
                windows=window_counts[rows],
                anchor=anchor[rows],
                fingerprint=fingerprint[rows],
                variants=variant_counts[rows],
                content=content.to_binary(),
            )

        skewed_rows = np.flatnonzero(variant_counts > MAX_VARIANTS)
        for rows in (
            skewed_rows[chunk]
            for chunk in slice_by_size(
                window_counts[skewed_rows] * matcher.window, PART_BYTES
            )
        ):
            starts = concat_ranges(start[rows], window_counts[rows])
            rows = np.repeat(rows, window_counts[rows])
            ones = np.ones_like(starts)
            hashes = hash_spans(
                symbols.values,
                symbols.offsets[doc_idx[rows]] + starts,
                matcher.window * ones,
            )
            yield _with_document_key(
                batch,
                doc_idx[rows],
                start=starts,
                windows=ones,
                anchor=anchor[rows] ^ mix64(hashes).view(np.int64),
                fingerprint=anchor[rows],
                variants=ones,
                content=pa.nulls(len(rows), pa.binary()),
            )


def _compare_segments(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows. Segments must be grouped by anchor and sorted earliest first."""
    for batch in _rebatch_by_anchor(batches):
        contents = Ragged.of_bytes(batch["content"], matcher.symbol_type)
        groups = Ragged(
            contents.values,
            contents.offsets[
                np.append(mark_run_starts(batch["anchor"].to_numpy()), True)
            ],
        )
        window_counts = batch["windows"].to_numpy()
        starts = concat_ranges(contents.starts, window_counts)
        _, first_indices, class_ids = np.unique(
            matcher.classes(groups, starts), return_index=True, return_inverse=True
        )
        occurrence_keys = (
            starts
            if matcher.within_documents
            else np.repeat(batch["doc_id"].to_numpy(), window_counts)
        )
        is_first = np.zeros(len(contents.values), bool)
        is_first[starts] = occurrence_keys == occurrence_keys[first_indices][class_ids]

        starts, lengths, _ = contents.runs(is_first)
        rows = contents.row_at(starts)
        yield _with_document_key(
            batch,
            rows,
            start=(batch["start"].to_numpy() - contents.starts)[rows] + starts,
            windows=lengths,
        )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            mark_run_starts(batch["anchor"].to_numpy())
        ).max(initial=0)
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def _flatten_structs(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into parent row indices and one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0)
    )
    return rows, [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]


def _with_document_key(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch with the document keys at ``rows`` of ``batch``, followed by ``columns``."""
    return pa.record_batch(
        {name: batch[name].take(rows) for name in DOCUMENT_KEY} | columns
    )
