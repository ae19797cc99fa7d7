"""Tests for analyses with non-obvious implementations, against brute-force or hand-computed results."""

import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import DAY, collect_row_counts, line, collect_rows, create_silver_df
from waybill.delivery.causes import mode_mix_effects
from waybill.delivery.trends import rolling_late_rate
from waybill.products import baskets as basket_jobs
from waybill.products.baskets import frequent_sets, pair_affinity
from waybill.products.sales import category_returns
from waybill.schema import LATE, ON_TIME


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(4)
    return [
        sorted(rng.sample(range(1, 13), size))
        for size in (12, 11, 9, 7, *[1, 2, 3, 4] * 6)
    ]


def create_basket_lines(spark, baskets):
    lines = [
        line(order_id, product_card_id=product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    return create_silver_df(spark, *lines, *lines[:5], line(-1))


@pytest.mark.parametrize(("min_orders", "tile_size"), [(1, 2), (3, 3), (5, 64)])
def test_pair_counts_are_exact_across_thresholds_and_tile_sizes(
    spark, baskets, min_orders, tile_size
):
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    pairs_df = pair_affinity(create_basket_lines(spark, baskets), min_orders, tile_size)
    assert collect_row_counts(
        pairs_df, "product_a", "product_b", "pair_orders"
    ) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_orders
    )


def test_frequent_itemsets_have_no_size_limit(spark, baskets):
    support = Counter(
        itemset
        for basket in baskets
        for size in range(1, 13)
        for itemset in combinations(basket, size)
    )
    expected = {
        ",".join(map(str, itemset)): count
        for itemset, count in support.items()
        if count >= 4
    }
    assert max(key.count(",") for key in expected) >= 3
    itemsets_df = frequent_sets(
        create_basket_lines(spark, baskets), min_support=Fraction(1, 8), min_orders=2
    )
    assert collect_row_counts(itemsets_df, "product_set", "order_count") == Counter(
        expected.items()
    )


def test_oversized_basket_is_counted_without_enumerating_combinations(spark):
    baskets = [range(20_000), *[[7, 8, 9]] * 4]
    silver_df = create_basket_lines(spark, baskets)
    assert collect_row_counts(pair_affinity(silver_df), "pair_orders") == {(5,): 3}
    assert collect_row_counts(frequent_sets(silver_df), "set_size", "order_count") == {
        (1, 5): 3,
        (2, 5): 3,
        (3, 5): 1,
    }


def test_large_disjoint_baskets_generate_no_candidate_pairs(spark, monkeypatch):
    count_dfs = []
    original_fn = basket_jobs._tally_pairs
    monkeypatch.setattr(
        basket_jobs,
        "_tally_pairs",
        lambda tiles: count_dfs.append(original_fn(tiles)) or count_dfs[-1],
    )
    large_baskets = [range(start, start + 300) for start in range(0, 3000, 300)]
    silver_df = create_basket_lines(
        spark,
        [
            *large_baskets,
            *([product] for product in range(3000) for _ in range(2)),
            [1, 2],
            [1, 2],
        ],
    )
    assert collect_rows(
        pair_affinity(silver_df), "product_a", "product_b", "pair_orders"
    ) == [(1, 2, 3)]
    assert collect_rows(count_dfs[0]) == [(1, 2, 2)]


def test_rolling_distinct_order_and_customer_counts_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (
            DAY + timedelta(rng.randrange(40)),
            rng.randrange(12),
            rng.randrange(6),
            rng.choice([LATE, ON_TIME]),
        )
        for _ in range(50)
    ]

    def compute_window_counts(last_day):
        window_rows = [row for row in rows if 0 <= (last_day - row[0]).days < 5]
        late_orders = {
            order_id for _, order_id, _, status in window_rows if status == LATE
        }
        return (
            last_day,
            len({row[1] for row in window_rows}),
            len({row[2] for row in window_rows}),
            len(late_orders),
        )

    lines = (
        line(order_id, 1, day, customer_id=customer_id, delivery_status=status)
        for day, order_id, customer_id, status in rows
    )
    rolling_df = rolling_late_rate(create_silver_df(spark, *lines), days=5)
    assert collect_row_counts(
        rolling_df, "order_date", "orders_5d", "customers_5d", "late_orders_5d"
    ) == Counter({compute_window_counts(day) for day, *_ in rows})


def test_late_rate_change_is_decomposed_into_mix_and_rate_effects(spark):
    shipments_by_month = {
        1: [("Air", LATE), *[("Road", ON_TIME)] * 3],
        2: [("Air", LATE), ("Road", ON_TIME)],
        3: [("Air", LATE), ("Road", LATE)],
        5: [("Air", LATE)],
    }
    lines = [
        line(
            1,
            order_date=date(2024, month, 9),
            shipping_mode=mode,
            delivery_status=status,
        )
        for month, shipments in shipments_by_month.items()
        for mode, status in shipments
    ]
    assert collect_row_counts(
        mode_mix_effects(create_silver_df(spark, *lines))
    ) == Counter(
        [
            (None, date(2024, 2, 1), 50.0, 25.0, 25.0, 0.0),
            (None, date(2024, 3, 1), 100.0, 50.0, 0.0, 50.0),
        ]
    )


def test_return_rate_is_relative_to_units_sold(spark):
    lines = [
        line(1, order_item_quantity=8, sales=80.0),
        line(2, order_item_quantity=-2, sales=-19.99),
        line(3),
    ]
    assert collect_rows(category_returns(create_silver_df(spark, *lines))) == [
        (None, None, 2024, 8, 2, 25.0, 19.99)
    ]
