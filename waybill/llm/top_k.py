"""Exact top-k search by integer inner product, with MaxScore pruning.

Each dimension is a term, and its posting list holds the vectors that are not zero there. As in Turtle and
Flood, "Query Evaluation: Strategies and Optimizations" (1995), the weakest terms of a query are non-essential
as long as their bounds together cannot beat the k-th best score so far. Only the other lists are traversed,
and the non-essential ones are probed for as long as a vector stays competitive.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    as_matrix,
    best_rows,
    search_in_tiles,
    usable_vectors,
)
from waybill.sources.scratch import stage

# A shard is traversed in windows that grow by this factor, and the terms are split anew for each.
_FIRST_WINDOW, _WINDOW_GROWTH = 1024, 4

_LONG = np.iinfo(np.int64)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Each query's ``k`` highest scores, or all if fewer, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A component ``x`` weighs ``floor(scale * x)``, and the score is the inner product of the weights; one
    beyond the range of a long stops at that range's end. Ties go to the smaller id, and the vector with the
    query's own id is left out.

    On either side, a row takes no part if its id or vector is null, or a component is null or not finite.
    Rows with one id count once, by their least vector. Shorter and empty vectors are filled up with zeros.
    """
    index = stage(usable_vectors(vectors), "vectors")
    search = partial(_search_shard, k, scale)
    return search_in_tiles(
        index, usable_vectors(queries), search, k, "long", shard_rows, block_rows
    )


class PostingLists:
    """For each term, the ascending rows in which it has a weight, those weights, and their extremes."""

    def __init__(self, weights: np.ndarray):
        self.rows = [np.flatnonzero(column) for column in weights.T]
        self.weights = [column[rows] for column, rows in zip(weights.T, self.rows)]
        self.least = weights.min(axis=0, initial=0)
        self.greatest = weights.max(axis=0, initial=0)
        self.edges = [0, min(_FIRST_WINDOW, len(weights))]
        while self.edges[-1] < len(weights):
            self.edges.append(min(self.edges[-1] * _WINDOW_GROWTH, len(weights)))
        self.cuts = [np.searchsorted(rows, self.edges).tolist() for rows in self.rows]

    def search(
        self, query: np.ndarray, k: int, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` candidate rows and their scores. Rows come in order, so a later one must beat a tie."""
        bounds = np.maximum(query * self.least, query * self.greatest)
        terms = np.flatnonzero((query != 0) & (self.least != self.greatest))
        terms = terms[np.argsort(bounds[terms])]
        bound_of_weakest = np.concatenate([[0], np.cumsum(bounds[terms])])

        scores = np.zeros(len(is_candidate), query.dtype)
        best = np.empty(0, np.int64)
        for window, (start, end) in enumerate(zip(self.edges, self.edges[1:])):
            bar = scores[best[-1]] if len(best) == k else None
            non_essential = (
                0
                if bar is None
                else int(np.searchsorted(bound_of_weakest[1:], bar, "right"))
            )
            for term in terms[non_essential:]:
                postings = slice(*self.cuts[term][window : window + 2])
                scores[self.rows[term][postings]] += (
                    query[term] * self.weights[term][postings]
                )

            rows = start + np.flatnonzero(is_candidate[start:end])
            for unprobed in range(non_essential, 0, -1):
                rows = rows[scores[rows] > bar - bound_of_weakest[unprobed]]
                term = terms[unprobed - 1]
                scores[rows] += query[term] * self._probe(term, rows)
            rows = np.concatenate([best, rows])
            best, _ = best_rows(rows, scores[rows], k)
        return best, scores[best]

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        places = np.minimum(
            np.searchsorted(self.rows[term], rows), len(self.rows[term]) - 1
        )
        return self.weights[term][places] * (self.rows[term][places] == rows)


def _search_shard(
    k: int, scale: float, shard: pa.Table, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = np.floor(scale * as_matrix(shard["embedding"]))
    queries = np.floor(scale * as_matrix(block["embedding"], vectors.shape[1]))
    fits = (
        vectors.shape[1]
        * np.abs(vectors).max(initial=1)
        * np.abs(queries).max(initial=1)
        < _LONG.max / 4
    )
    vectors, queries = (
        side.astype(np.int64) if fits else _unbounded(side)
        for side in (vectors, queries)
    )

    postings = PostingLists(vectors)
    ids = shard["vec_id"].to_numpy()
    for query_id, query in zip(block["vec_id"].to_numpy(), queries):
        rows, scores = postings.search(query, k, ids != query_id)
        yield rows, np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)


def _unbounded(weights: np.ndarray) -> np.ndarray:
    """Whole numbers as Python integers, which are slow but cannot overflow."""
    return np.frompyfunc(int, 1, 1)(np.nan_to_num(weights))
