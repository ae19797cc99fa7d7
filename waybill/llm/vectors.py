"""Searching a table of vectors for a table of queries, tile by tile.

Vectors are dealt into shards and queries into blocks by a hash of their ids, so copies spread evenly. A task
holds one shard and one block at a time. Neither table is collected or broadcast, and either may be large.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from waybill.llm.arrays import Ragged, ranges
from waybill.operators.dedup import least_per_key
from waybill.operators.ranking import POSITION, top_per_group
from waybill.sources.scratch import stage

# A vector is shuffled once per block and a query once per shard, so square tiles move the least for their memory.
SHARD_ROWS = BLOCK_ROWS = 16_384

# Given a shard in the order of its ids and a block of queries: for each query, rows of the shard and their scores.
TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One ``embedding`` of finite numbers per ``vec_id``, the least if there are several."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id") & is_finite
    )
    return least_per_key(usable, ["vec_id"])


def search_in_tiles(
    index: DataFrame,
    queries: DataFrame,
    search: TileSearch,
    k: int,
    score_type: str,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Each query's ``k`` best finds of all shards, as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    queries = stage(queries, "queries")
    counts = {
        "shard": index.count() // shard_rows + 1,
        "block": queries.count() // block_rows + 1,
    }

    def tiled(rows: DataFrame, own: str, other: str) -> GroupedData:
        dealt = rows.withColumn(
            own, F.pmod(F.xxhash64("vec_id"), counts[own]).cast("int")
        )
        return dealt.withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(counts[other] - 1)))
        ).groupBy(*counts)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        found = list(search(shard, block)) if shard.num_rows and block.num_rows else []
        nothing = np.empty(0, np.int64), np.empty(0, score_type)
        rows, scores = (np.concatenate(column) for column in zip(nothing, *found))
        query_ids = np.repeat(
            block["vec_id"].to_numpy(), [len(own) for own, _ in found] or 0
        )
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": shard["vec_id"].take(rows),
                "score": scores,
            }
        )

    tiles = tiled(index, "shard", "block").cogroup(tiled(queries, "block", "shard"))
    finds = tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    best = top_per_group(finds, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", F.col(POSITION).alias("rank"), "vec_id", "score")


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """The vectors as rows of doubles, cut or filled with zeros to ``width``, by default that of the longest."""
    vectors = Ragged.of_lists(embeddings)
    matrix = np.zeros((len(vectors), max(vectors.lengths.max(initial=0), width or 0)))
    matrix[vectors.row_numbers(), ranges(0, vectors.lengths)] = vectors.values
    return matrix[:, :width]


def best_rows(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest scores, best first and the lower row on ties, and those scores."""
    if len(rows) > k:
        contends = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[contends], scores[contends]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
