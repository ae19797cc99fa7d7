"""Approximate nearest neighbours by inner product, from one bit per dimension.

The codes are those of Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error
Bound for Approximate Nearest Neighbor Search" (2024). A vector is centred and randomly rotated, and the signs
of the result are kept, with one number that makes the estimated inner product unbiased and one that bounds
its error. Only vectors whose bound leaves them a chance are scored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import Ragged
from waybill.llm.documents import with_fields
from waybill.llm.text import in_parts, struct_of
from waybill.llm.vectors import (
    BLOCK_ROWS,
    SHARD_ROWS,
    as_matrix,
    best_rows,
    search_in_tiles,
    usable_vectors,
)
from waybill.sources.scratch import stage

_WORD_BITS = 64
_QUERY_BITS = 4


@dataclass(frozen=True)
class Quantizer:
    """The centre and the rotation that all codes of an index share."""

    centre: np.ndarray
    rotation: np.ndarray

    @property
    def width(self) -> int:
        return len(self.centre)

    def encode(self, embeddings: pa.Array) -> pa.Array:
        """Each vector's ``code``, the ``scale`` of its estimates, and their standard ``error`` for a unit query."""
        rotated = (as_matrix(embeddings, self.width) - self.centre) @ self.rotation
        squares = (rotated**2).sum(axis=1)
        scale = squares / np.maximum(np.abs(rotated).sum(axis=1), np.finfo(float).tiny)
        error = np.sqrt(
            np.maximum(self.width * scale**2 - squares, 0) / (self.width - 1)
        )
        codes = Ragged(
            np.packbits(rotated > 0), np.arange(len(rotated) + 1) * self.width // 8
        )
        return struct_of(code=codes.to_binary(), scale=scale, error=error)

    def estimate(
        self, query: np.ndarray, codes: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Inner products with the vectors whose codes are the columns of ``codes``, by counting common bits.

        The rotated query is rounded to a few bits per dimension, and each plane of those meets the codes.
        """
        rotated = query @ self.rotation
        low = rotated.min()
        step = (rotated.max() - low) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((rotated - low) / step).astype(np.uint8)
        where_set = low * np.bitwise_count(codes).sum(axis=0)
        for bit in range(_QUERY_BITS):
            plane = np.packbits(levels >> bit & 1).view(np.uint64)
            where_set += (
                step * 2**bit * np.bitwise_count(codes & plane[:, None]).sum(axis=0)
            )
        everywhere = low * self.width + step * levels.sum()
        return query @ self.centre + scale * (2 * where_set - everywhere)


@dataclass(frozen=True)
class BitIndex:
    """A stored table of every usable vector with its code, and the quantizer that made the codes."""

    rows: DataFrame
    quantizer: Quantizer


def build_bit_index(vectors: DataFrame, seed: int = 0) -> BitIndex:
    """Index all vectors, around their common mean.

    A row takes no part if its id is null, or its vector is null, empty or zero or has a null or non-finite
    component. Rows with one id count once, by their least vector. Shorter vectors are filled up with zeros.
    """
    usable = _directed(vectors)
    means = (
        usable.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.avg("col").cast("float"))
        .collect()
    )
    centre = np.zeros(_WORD_BITS * math.ceil(max(len(means), 1) / _WORD_BITS))
    for position, mean in means:
        centre[position] = mean
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(centre), len(centre)))
    )
    quantizer = Quantizer(centre, rotation)
    encode = in_parts(
        quantizer.encode, "struct<code: binary, scale: double, error: double>"
    )
    return BitIndex(
        stage(with_fields(usable, encode("embedding")), "bit-index"), quantizer
    )


def nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    margin: float = 2.3,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Each query's ``k`` nearest vectors found, or all if fewer, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact inner product, and ties go to the smaller id. The vector with the query's own id
    is left out, and queries that could not be indexed get no rows. A vector is scored unless its estimate
    falls short by over ``margin`` standard errors, which at 2.3 misses about one in a hundred close calls.
    """
    search = partial(_search_shard, index.quantizer, k, margin)
    return search_in_tiles(
        index.rows, _directed(queries), search, k, "double", shard_rows, block_rows
    )


def _directed(vectors: DataFrame) -> DataFrame:
    return usable_vectors(
        vectors.where(F.exists("embedding", lambda component: component != 0))
    )


def _search_shard(
    quantizer: Quantizer, k: int, margin: float, shard: pa.Table, block: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The best estimates are scored first and set the bar; then all others whose upper bound reaches it."""
    ids, scale, error = (
        shard[name].to_numpy() for name in ("vec_id", "scale", "error")
    )
    codes = (
        Ragged.of_bytes(shard["code"].combine_chunks(), np.uint64)
        .values.reshape(len(ids), -1)
        .T.copy()
    )
    vectors = as_matrix(shard["embedding"], quantizer.width)
    for query_id, query in zip(
        block["vec_id"].to_numpy(), as_matrix(block["embedding"], quantizer.width)
    ):
        others = np.flatnonzero(ids != query_id)
        if len(others) > 4 * k:
            upper = (
                quantizer.estimate(query, codes, scale)
                + margin * np.linalg.norm(query) * error
            )[others]
            promising = np.argpartition(upper, -4 * k)[-4 * k :]
            bar = np.sort((vectors[others[promising]] * query).sum(axis=1))[-k]
            upper[promising] = np.inf
            others = others[upper >= bar]
        yield best_rows(others, (vectors[others] * query).sum(axis=1), k)
