"""Tests for the gold tables and serving queries, using hand-calculated expected values."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import PlantedFailure, line, collect_rows, create_silver_df
from waybill.plans import publishing, serving
from waybill.plans.gold import DELIVERY, GOLD_TABLES, SHIPPING, SUPPLIER, write_gold
from waybill.schema import CANCELED, EARLY, LATE, ON_TIME
from waybill.sources import tables

COLUMNS = (
    "order_id order_item_id market order_region shipping_mode delivery_status days_shipping_real "
    "days_shipping_scheduled category_name order_item_quantity sales order_profit_per_order"
).split()
LINES = [
    (1, 1, "North", "Coast", "Air", LATE, 5, 2, "Tea", 2, 1.005, 0.1),
    (1, 2, "North", "Coast", "Air", LATE, 4, 2, "Tea", 1, 2.0, 0.2),
    (1, 3, "North", "Coast", "Air", ON_TIME, 2, None, "Cups", 3, 30.0, -3.0),
    (
        1,
        4,
        "North",
        "Hills",
        "Air",
        "late delivery",
        None,
        None,
        "Cups",
        -3,
        -30.0,
        1.0,
    ),
    (2, 1, "North", "Coast", "Road", EARLY, 1, 4, "Tea", None, None, None),
    (3, 1, None, None, "Road", CANCELED, 2, 4, None, None, None, None),
]


@pytest.fixture(scope="module")
def gold_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("gold"))
    silver_df = create_silver_df(
        spark, *(line(**dict(zip(COLUMNS, values))) for values in LINES)
    )
    assert write_gold(silver_df, path) == {table.name: 3 for table in GOLD_TABLES}
    return path


def read_in_stored_order(table, gold_path):
    part_files = sorted(Path(table.path(gold_path)).glob("*.parquet"))
    return [
        tuple(row.values())
        for part_file in part_files
        for row in pq.read_table(part_file).to_pylist()
    ]


def test_delivery_metrics_count_distinct_orders_and_average_over_lines(gold_path):
    assert read_in_stored_order(DELIVERY, gold_path) == [
        (None, None, 1, 0, 0, 0, 1, 2.0, 4.0, -2.0, 0.0),
        ("North", "Coast", 2, 1, 1, 1, 0, 3.0, 2.67, 0.67, 50.0),
        ("North", "Hills", 1, 0, 0, 0, 0, None, None, None, 0.0),
    ]


def test_margins_use_rounded_totals_and_are_null_without_revenue(gold_path):
    assert read_in_stored_order(SUPPLIER, gold_path) == [
        (None, None, 1, None, None, None, None, None, None, None),
        (None, "Cups", 1, 0, 0.0, -2.0, None, None, None, None),
        (None, "Tea", 2, 3, 3.01, 0.3, None, None, None, 9.97),
    ]


def test_means_round_ties_away_from_zero_and_skip_nulls(spark):
    columns = ("order_item_discount_rate", "order_item_profit_ratio", "product_price")
    rows = [(0.1001, -0.0002, 1.0), (0.1002, -0.0003, 1.01), (None, None, None)]
    silver_df = create_silver_df(
        spark, *(line(1, **dict(zip(columns, row))) for row in rows)
    )
    means = collect_rows(
        SUPPLIER.build(silver_df),
        "avg_discount_rate",
        "avg_profit_ratio",
        "avg_product_price",
    )
    assert means == [(0.1002, -0.0003, 1.01)]


def test_margins_and_means_keep_precision_for_large_amounts(spark):
    lines = [
        line(order_id, sales=5e11, order_profit_per_order=60_025_000_000.0)
        for order_id in range(4)
    ]
    lines += [line(4, sales=176.01, order_profit_per_order=21.13, product_price=0.01)]
    lines += [line(5, product_price=1_000_000_000_000.01)]
    supplier_df = SUPPLIER.build(create_silver_df(spark, *lines))
    metrics = collect_rows(
        supplier_df, "total_revenue", "profit_margin_pct", "avg_product_price"
    )
    assert metrics == [(2_000_000_000_176.01, 12.0, 500_000_000_000.01)]


def test_table_stays_readable_during_overwrite_and_after_failure(
    spark, tmp_path, fail_once
):
    def write_table(order_count):
        DELIVERY.store(
            DELIVERY.build(create_silver_df(spark, *map(line, range(order_count)))),
            str(tmp_path),
        )

    def read_after_interrupted_overwrite(order_count):
        fail_once(tables, "counted")
        with pytest.raises(PlantedFailure):
            write_table(order_count)
        for path in Path(DELIVERY.path(str(tmp_path))).iterdir():
            path.unlink()
        return collect_rows(DELIVERY.read(spark, str(tmp_path)), "total_orders")

    write_table(1)
    assert (
        read_after_interrupted_overwrite(2)
        == read_after_interrupted_overwrite(3)
        == [(2,)]
    )
    write_table(4)
    assert collect_rows(DELIVERY.read(spark, str(tmp_path)), "total_orders") == [(4,)]


def test_build_handles_extreme_amounts(spark):
    silver_df = create_silver_df(
        spark,
        line(1, sales=1e20, order_profit_per_order=1e19, product_price=1e300),
        line(2),
    )
    metrics = collect_rows(
        SUPPLIER.build(silver_df),
        "total_revenue",
        "avg_product_price",
        "profit_margin_pct",
    )
    assert metrics == [(1e20, 1e300, 10.0)]


def test_order_is_counted_once_per_delivery_status(gold_path):
    assert read_in_stored_order(SHIPPING, gold_path) == [
        ("Air", "North", 1, 3.67, 2.0, 2.5, 1, 1, 0, 100.0, 100.0, 0.0),
        ("Road", None, 1, 2.0, 4.0, -2.0, 0, 0, 0, 0.0, 0.0, 0.0),
        ("Road", "North", 1, 1.0, 4.0, -3.0, 0, 0, 1, 0.0, 0.0, 100.0),
    ]


def test_report_sections_contain_ranked_rows(spark, gold_path, tmp_path):
    sections = publishing.run_report(spark, gold_path, str(tmp_path), top=2)
    assert {name: collect_rows(df) for name, df in sections.items()} == {
        "markets": [(1, "North", 3, 1, 33.33), (2, None, 1, 0, 0.0)],
        "categories": [
            (1, None, "Tea", 3.01, 0.3, 9.97),
            (2, None, "Cups", 0.0, -2.0, None),
        ],
        "modes": [
            (1, "Air", 1, 3.67, 2.0, 100.0, 100.0),
            (2, "Road", 2, 1.5, 4.0, 0.0, 0.0),
        ],
    }


def test_dashboard_returns_overview_and_tables_sorted_nulls_last(
    spark, gold_path, tmp_path
):
    dashboard = publishing.run_dashboard(spark, gold_path, str(tmp_path))
    assert collect_rows(dashboard["overview"]) == [(4, 1, 25.0, "Road")]
    assert collect_rows(dashboard["regions"], "sort_position", "order_region") == [
        (1, "Coast"),
        (2, "Hills"),
        (3, None),
    ]
    assert collect_rows(dashboard["categories"], "sort_position", "category_name") == [
        (1, "Tea"),
        (2, "Cups"),
        (3, None),
    ]
    assert collect_rows(dashboard["shipping"], "shipping_mode", "market") == [
        ("Air", "North"),
        ("Road", "North"),
        ("Road", None),
    ]


@pytest.mark.parametrize(("status_by_air", "best"), [(LATE, None), (ON_TIME, "Air")])
def test_null_shipping_mode_can_rank_first_but_loses_ties(spark, status_by_air, best):
    silver_df = create_silver_df(
        spark, line(1, shipping_mode="Air", delivery_status=status_by_air), line(2)
    )
    overview_df = serving.kpi_overview(
        DELIVERY.build(silver_df), SHIPPING.build(silver_df)
    )
    assert collect_rows(overview_df, "best_shipping_mode") == [(best,)]


def test_gold_supports_ad_hoc_sql(spark, gold_path):
    statement = (
        "SELECT order_region FROM delivery_performance WHERE late_deliveries > 0"
    )
    assert collect_rows(publishing.query_gold(spark, gold_path, statement)) == [
        ("Coast",)
    ]
