"""Tests that approximate aggregations stay within their error bounds."""

import pytest

from tests.support import collect_rows, fetch_sql_rows
from waybill.estimates import queries
from waybill.estimates.sketches import KEY_COLUMNS, QUANTILE_PERCENTS, heavy_keys
from waybill.functions.sql import money, count_orders_with_status
from waybill.schema import LATE


@pytest.fixture(params=["large", "tangled", "empty"])
def data_dir(request, datasets, sample_data):
    """Return a dataset directory. The large sample's cardinality is high enough to make the sketches approximate."""
    return sample_data("sf0.1") if request.param == "large" else datasets[request.param]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_delivery_performance_is_within_error_bounds(spark, data_dir):
    statement = f"""
        SELECT market, order_region, count(*), count(DISTINCT order_id), {count_orders_with_status(LATE)}
        FROM silver_lines GROUP BY ALL"""
    expected = {
        row[:2]: (row[2], approx_count(row[3]), approx_count(row[4]))
        for row in fetch_sql_rows(data_dir, statement)
    }
    estimates = collect_rows(queries.approx_delivery_performance(spark, data_dir))
    assert {row[:2]: row[2:5] for row in estimates} == expected
    assert all(
        late <= total and rate == pytest.approx(100 * late / total)
        for *_, total, late, rate in estimates
    )


def test_approx_customer_reach_is_within_error_bounds(spark, data_dir):
    statement = """
        SELECT market, kind, CASE WHEN kind <> 'all' THEN CAST(date_trunc(kind, order_date) AS DATE) END,
               count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS kind FROM silver_lines) GROUP BY ALL"""
    expected = {
        row[:3]: (row[3], approx_count(row[4]), approx_count(row[5]))
        for row in fetch_sql_rows(data_dir, statement)
    }
    assert {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_customer_reach(spark, data_dir))
    } == expected


def test_approx_order_value_quantiles_are_within_rank_error(spark, data_dir):
    statement = f"""
        SELECT market, list(value)
        FROM (SELECT market, order_id, {money("sales")} AS value FROM silver_lines WHERE sales NOT NULL GROUP BY ALL)
        GROUP BY market"""
    order_values = dict(fetch_sql_rows(data_dir, statement))
    quantiles = collect_rows(queries.approx_order_value_quantiles(spark, data_dir))
    assert {row[:2] for row in quantiles} == {
        (market, percentile)
        for market in order_values
        for percentile in QUANTILE_PERCENTS
    }
    for market, percentile, order_count, estimate in quantiles:
        assert (
            order_count == len(order_values[market])
            and estimate in order_values[market]
        )
        assert (
            sum(value < estimate for value in order_values[market])
            <= (percentile / 100 + 0.001) * order_count
        )
        assert (
            sum(value <= estimate for value in order_values[market])
            >= (percentile / 100 - 0.001) * order_count
        )


def test_approx_heavy_keys_finds_heavy_hitters_within_error_bounds(spark, data_dir):
    statement = " UNION ALL ".join(
        f"SELECT '{name}', {name}, count(*) FROM silver_lines WHERE {name} NOT NULL GROUP BY ALL"
        for name in KEY_COLUMNS
    )
    exact_counts = {
        (name, value): count
        for name, value, count in fetch_sql_rows(data_dir, statement)
    }
    ((total_rows,),) = fetch_sql_rows(data_dir, "SELECT count(*) FROM silver_lines")
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_heavy_keys(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count * 100 >= total_rows
    }
    assert estimates == {
        key: (pytest.approx(exact_counts[key], abs=total_rows / 1000), total_rows)
        for key in estimates
    }
    assert all(exact_counts[key] >= 0.009 * total_rows for key in estimates)


def test_heavy_hitter_at_threshold_is_detected_regardless_of_row_distribution(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "IF(id < 3000, -1, id) AS first",
        "IF(id >= 297000, -1, id) AS last",
        "IF(id % 100 = 0, -1, id) AS spread",
    )
    actual = collect_rows(heavy_keys(df, df.columns), "key_column", "key_value")
    assert sorted(actual) == [("first", -1), ("last", -1), ("spread", -1)]
