"""Tests for the shared operators against brute-force reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.datasets import utc_timestamp
from tests.support import DAY, collect_row_counts, create_df, collect_rows
from waybill.operators.batches import split_by_arrival_time
from waybill.operators.components import connected_components
from waybill.operators.dedup import deduplicate_keep_min
from waybill.operators.joins import null_safe_join
from waybill.operators.ranking import with_preceding_totals


def brute_force_components(edges) -> Counter:
    components: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in components if component.intersection(edge)
        ]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return Counter(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_on_chains_stars_and_random_edges(spark, seed):
    rng = random.Random(seed)
    shuffled_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *((node, node + 1) for node in range(-40, 0)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2400, 2600)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(220)),
    ]
    assert collect_row_counts(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == brute_force_components(edges)


def test_running_totals_accumulate_across_range_partitions(spark, sql_settings):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randint(-5, 9))
        for position in range(300)
    ]
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = create_df(spark, "label string, place int, amount int", rows)
    totals_df = with_preceding_totals(
        df, [F.desc("place")], {"before": F.col("amount")}, ["label"]
    )
    assert dict(collect_rows(totals_df, "place", "before")) == {
        position: sum(
            amount
            for other_label, _, amount in rows[position + 1 :]
            if other_label == label
        )
        for label, position, _ in rows
    }


def test_deduplicate_keeps_entire_min_row_with_nulls_last_and_code_point_ordering(
    spark,
):
    rows = [
        (1, None, 0),
        (1, "a", 1),
        (1, "B", None),
        (1, "B", 9),
        (None, "😀", 1),
        (None, "￮", 2),
    ]
    deduplicated_df = deduplicate_keep_min(
        create_df(spark, "id int, `odd.name` string, amount int", rows), ["id"]
    )
    assert collect_row_counts(deduplicated_df) == Counter([(1, "B", 9), (None, "￮", 2)])


def test_null_join_keys_match_each_other_but_not_zero(spark):
    left_df = create_df(spark, "id int", [(None,), (0,)])
    right_df = create_df(spark, "id int, found boolean", [(None, True)])
    assert collect_row_counts(
        null_safe_join(left_df, right_df, ["id"], "left")
    ) == Counter([(None, True), (0, None)])


def test_arrival_batches_contain_each_row_exactly_once_in_order(spark):
    df = create_df(
        spark,
        "hour int, at timestamp",
        [(hour, utc_timestamp(DAY, hour)) for hour in (0, 0, 1, 4, 4, 9)],
    )
    batches = split_by_arrival_time(df, "at", 3)
    assert [
        sorted(hour for (hour,) in collect_rows(batch_df, "hour"))
        for batch_df in batches
    ] == [[0, 0, 1], [4, 4], [9]]
