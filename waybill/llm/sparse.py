"""Sparse feature matrices and document frequency counts for linear text classifiers."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import Ragged, mark_run_starts, find_segments
from waybill.llm.text import chunk_slices, make_struct_array

SPARSE_ROW_TYPE = "struct<columns: array<int>, values: array<float>>"


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix, stored as each row's non-zero ``columns`` and their ``values``."""

    columns: Ragged
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, num_cols: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) index pairs."""
        col_bits = int(num_cols - 1).bit_length()
        keys = (
            rows.astype(np.uint32 if num_rows << col_bits < 1 << 32 else np.uint64)
            << col_bits
        )
        keys |= columns.astype(keys.dtype, copy=False)
        keys.sort()
        run_starts, counts = find_segments(mark_run_starts(keys))
        keys = keys[run_starts]
        offsets = np.searchsorted(
            keys, np.arange(num_rows + 1, dtype=keys.dtype) << col_bits
        )
        return cls(
            Ragged((keys & (1 << col_bits) - 1).astype(np.int32), offsets),
            counts.astype(np.float32),
        )

    @classmethod
    def of_arrow(cls, rows: pa.ChunkedArray) -> "SparseRows":
        columns, values = map(Ragged.of_lists, rows.flatten())
        return cls(columns, values.values)

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow array of type ``SPARSE_ROW_TYPE``."""
        return make_struct_array(
            columns=self.columns.to_lists(),
            values=Ragged(self.values, self.columns.offsets).to_lists(),
        )

    def __len__(self) -> int:
        return len(self.columns)

    def take(self, rows: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.columns.take(rows),
            Ragged(self.values, self.columns.offsets).take(rows).values,
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one term per stored value."""
        sums = np.zeros(len(self))
        nonempty_rows = np.flatnonzero(self.columns.lengths)
        sums[nonempty_rows] = np.add.reduceat(
            terms, self.columns.starts[nonempty_rows], dtype=float
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(self.values * weights.take(self.columns.values))

    def transposed_times(self, errors: np.ndarray, num_cols: int) -> np.ndarray:
        return np.bincount(
            self.columns.values,
            self.values * np.repeat(errors, self.columns.lengths),
            num_cols,
        )


def document_frequencies(
    docs_df: DataFrame,
    text: Column,
    extract_features: Callable[[pa.Array], SparseRows],
    num_features: int,
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each feature and the total row count.

    Counts are pre-aggregated, so each task emits, and the driver collects, at most ``num_features`` feature counts.
    """

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_features + 1, np.int64)
        for texts in (batch[0] for batch in batches):
            totals[num_features] += len(texts)
            for chunk in chunk_slices(texts):
                np.add.at(totals, extract_features(texts[chunk]).columns.values, 1)
        feature_ids = np.flatnonzero(totals)
        yield pa.record_batch({"feature": feature_ids, "rows": totals[feature_ids]})

    partial_counts_df = docs_df.select(text).mapInArrow(
        count_features, "feature bigint, rows bigint"
    )
    feature_counts = (
        partial_counts_df.groupBy("feature").agg(F.sum("rows").alias("rows")).toArrow()
    )
    frequencies = np.zeros(num_features + 1, np.int64)
    frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "rows"
    ].to_numpy()
    return frequencies[:num_features], int(frequencies[num_features])
