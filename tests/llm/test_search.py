"""Tests for exact and approximate vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    VECTOR_SCHEMA,
    generate_clustered_vectors,
    create_documents_df,
)
from tests.support import collect_rows
from waybill.llm.arrays import Ragged
from waybill.llm.neighbours import Quantizer, build_bit_index, nearest_neighbours
from waybill.llm.top_k import PostingLists, exact_top_k

INVALID_VECTORS = [
    (None, [9.0]),
    (-50, None),
    (-100, [1.0, None]),
    (-150, [math.nan]),
    (-200, [1.0, -math.inf]),
]


def brute_force_top_k(rows, k, weight_fn):
    ids = np.array([vec_id for vec_id, _ in rows])
    dim = max(len(vector) for _, vector in rows)
    vectors = weight_fn(
        np.array([vector + [0.0] * (dim - len(vector)) for _, vector in rows])
    )
    for query_id, query in zip(ids[ids % 50 == 0], vectors[ids % 50 == 0]):
        scores = (vectors * query).sum(axis=1)
        ranked_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        yield from (
            (query_id, rank, ids[i], scores[i])
            for rank, i in enumerate(ranked_indices[:k], 1)
        )


def select_query_vectors(vectors_df):
    return vectors_df.where(F.coalesce("vec_id", F.lit(0)) % 50 == 0)


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    rows = [
        *generate_clustered_vectors(4000),
        (5000, []),
        (5050, [0.0, 0.0]),
        (5100, [0.5, -0.25]),
    ]
    vectors_df = create_documents_df(
        spark, rows + rows[:60] + INVALID_VECTORS, VECTOR_SCHEMA
    )
    result_df = exact_top_k(
        vectors_df, select_query_vectors(vectors_df), shard_rows=2500, block_rows=30
    )
    assert sorted(collect_rows(result_df)) == sorted(
        brute_force_top_k(rows, 10, lambda x: np.floor(1024 * x))
    )


def test_top_k_handles_fewer_than_k_candidates_and_clamps_overflow(spark):
    vectors_df = create_documents_df(
        spark,
        [(0, [2.0**30, 1.0]), (1, [2.0**40, 0.0]), (2, [1.0, -1.0]), (3, [-(2.0**99)])],
        VECTOR_SCHEMA,
    )
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 2, 2**50 - 2**20), (0, 3, 3, -(2**63))]
    assert (
        sorted(collect_rows(exact_top_k(vectors_df, select_query_vectors(vectors_df))))
        == expected
    )


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 1000), st.sampled_from([0.001, 0.05, 1.0]), st.sampled_from([-9, 0])
)
def test_max_score_is_exact_on_sparse_and_signed_postings(seed, density, min_weight):
    rng = np.random.default_rng(seed)
    weights = rng.integers(min_weight, 10, (6000, 12)) * (
        rng.random((6000, 12)) < density
    )
    query = rng.integers(-5, 6, 12)
    indices, scores = PostingLists(weights).search(query, 7, np.ones(6000, bool))
    assert list(indices) == list(np.argsort(-(weights @ query), kind="stable")[:7])
    assert list(scores) == list(weights[indices] @ query)


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rows = [*generate_clustered_vectors(4000), (5100, [0.5, -0.25])]
    vectors_df = create_documents_df(
        spark,
        rows + rows[:60] + INVALID_VECTORS + [(5000, []), (5050, [0.0, -0.0])],
        VECTOR_SCHEMA,
    )
    index = build_bit_index(vectors_df)
    actual = sorted(
        collect_rows(
            nearest_neighbours(
                index, select_query_vectors(vectors_df), shard_rows=2500, block_rows=30
            )
        )
    )
    exact = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in brute_force_top_k(
            rows, len(rows), np.asarray
        )
    }

    assert index.rows.count() == len(rows) and len(actual) == 81 * 20
    assert [score for *_, score in actual] == pytest.approx(
        [exact[row[0], row[2]][1] for row in actual], rel=1e-12
    )
    assert (
        np.mean([exact[query_id, vec_id][0] <= 20 for query_id, _, vec_id, _ in actual])
        > 0.97
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_quantizer_estimates_are_unbiased_with_calibrated_error():
    rng = np.random.default_rng(0)
    vectors = rng.normal(1, 2, (4000, 128))
    query = rng.normal(size=128)
    quantizer = Quantizer(
        vectors.mean(axis=0), np.linalg.qr(rng.normal(size=(128, 128)))[0]
    )
    code, scale, error = quantizer.encode(pa.array(list(vectors))).flatten()
    codes = Ragged.of_bytes(code, np.uint64).values.reshape(4000, 2).T
    residuals = quantizer.estimate(query, codes, scale.to_numpy()) - vectors @ query
    z_scores = residuals / (np.linalg.norm(query) * error.to_numpy())
    assert z_scores.mean() == pytest.approx(
        0, abs=0.1
    ) and z_scores.std() == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    vectors_df = create_documents_df(spark, rows, VECTOR_SCHEMA)
    assert collect_rows(exact_top_k(vectors_df, select_query_vectors(vectors_df))) == []
    assert (
        collect_rows(
            nearest_neighbours(
                build_bit_index(vectors_df), select_query_vectors(vectors_df)
            )
        )
        == []
    )
