"""Tests for near-duplicate pairs and connected components, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    collect_and_check_passthrough,
    generate_messy_corpus,
    generate_words,
)
from tests.support import assert_rows, collect_row_counts
from waybill.llm import jaccard_join
from waybill.llm.jaccard_join import (
    cheapest_boundary,
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)


def shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, 1))
        if tokens
    }


def brute_force_components(rows, threshold, shingle_size):
    shingle_sets = {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in rows
        if doc_id is not None
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(
        [doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2
    ):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap >= threshold * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            min_root, max_root = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return Counter(
        (doc_id, len(shingles(text, shingle_size)), components.get(doc_id))
        for doc_id, text in rows
    )


def brute_force_pairs(rows, threshold, shingle_size):
    representatives = {
        frozenset(shingles(text, shingle_size)): doc_id
        for doc_id, text in sorted(rows, reverse=True)
    }
    for left, right in combinations(representatives, 2):
        if len(left & right) >= threshold * len(left | right):
            yield *sorted([representatives[left], representatives[right]]), len(
                left & right
            ) / len(left | right)


def test_components_match_brute_force_with_dense_clusters_and_chains(spark):
    rng = random.Random(2)
    base_words = generate_words(rng, 90)
    chain_words = generate_words(rng, 70)
    rows = generate_messy_corpus() + [
        (1000 + n, " ".join(apply_random_edits(rng, base_words, 1 + n % 3)))
        for n in range(120)
    ]
    for step in range(15):
        chain_words = apply_random_edits(rng, chain_words, 1)
        rows.append((2000 - step, " ".join(chain_words)))
    assert collect_row_counts(
        near_duplicate_components(create_documents_df(spark, rows))
    ) == brute_force_components(rows, Fraction(4, 5), 5)


@pytest.mark.parametrize("boundary", [0, 5, 256])
def test_components_match_brute_force_at_any_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(jaccard_join, "cheapest_boundary", lambda *args: boundary)
    monkeypatch.setattr(jaccard_join, "LONG_LIST", 1000)
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 12))))
        for n in range(300)
    ]
    expected = brute_force_components(rows, Fraction(3, 5), 1)
    assert 100 < len({component for *_, component in expected}) < 270
    assert (
        collect_row_counts(
            near_duplicate_components(
                create_documents_df(spark, rows), Fraction(3, 5), 1
            )
        )
        == expected
    )


@pytest.mark.parametrize("boundary", [0, 5, 256])
def test_similar_pairs_match_brute_force_at_any_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(jaccard_join, "cheapest_boundary", lambda *args: boundary)
    rng = random.Random(5)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 14))))
        for n in range(300)
    ]
    expected = list(brute_force_pairs(rows, Fraction(3, 5), 1))
    assert len(expected) > 1000
    assert_rows(
        find_similar_pairs(create_documents_df(spark, rows), Fraction(3, 5), 1).pairs,
        *expected,
    )


def test_exact_duplicates_are_paired_via_their_representative(spark):
    short_text = "a b c d e f g h"
    long_text = "A b c d e f g h i"
    rows = [
        (7, short_text),
        (8, short_text.upper()),
        (3, long_text),
        (3, long_text),
        (9, "a b c d e f g"),
        (9, long_text),
    ]
    rows += [(10, ""), (11, ""), (12, None), (None, short_text)]
    pairs_df, membership_df = find_similar_pairs(create_documents_df(spark, rows))
    assert_rows(pairs_df, (3, 7, 0.8))
    assert_rows(membership_df, (3, 3), (7, 7), (8, 7), (9, 9), (9, 3))


@pytest.mark.parametrize("threshold", [0.5, 1.01])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_pairs(create_documents_df(spark, []), threshold)


def test_cheapest_boundary_is_subset_cost_break_even_point():
    set_counts = np.array([0, 0, *[10] * 38])
    candidate_counts = 9.2 * set_counts * np.arange(40)
    assert [
        cheapest_boundary(set_counts, candidate_counts, recurrence)
        for recurrence in (0, 0.5)
    ] == [21, 4]


def test_cluster_below_threshold_does_not_cause_candidate_pair_explosion(
    spark, monkeypatch
):
    rng = random.Random(4)
    base_words, rows = generate_words(rng, 150), []
    for doc_id in range(300):
        edit_positions = rng.sample(range(10, 140, 5), 3)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{doc_id}" if n in edit_positions else word
                    for n, word in enumerate(base_words)
                ),
            )
        )
    candidate_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    assert collect_row_counts(
        near_duplicate_components(create_documents_df(spark, rows))
    ) == brute_force_components(rows, Fraction(4, 5), 5)
    assert sum(candidate_counts) < 5 * len(rows)


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (7, "a b c d e f g h"),
        (3, "A b c d e f g h i"),
        (3, "A b c d e f g h i"),
        (9, "a b c d e f g"),
    ]
    rows += [
        (10, ""),
        (11, ""),
        (12, None),
        (None, "x"),
        (None, "x"),
        (13, "x"),
        (14, " X "),
    ]
    id_counts = Counter(
        row["doc_id"]
        for row in collect_and_check_passthrough(
            drop_near_duplicates(create_documents_df(spark, rows))
        )
    )
    assert id_counts == Counter([3, 9, 10, 11, 12, None, None, 13])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            drop_near_duplicates(create_documents_df(spark, []))
        )
        == []
    )
    assert [
        df.count() for df in find_similar_pairs(create_documents_df(spark, []))
    ] == [0, 0]
