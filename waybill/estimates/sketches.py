"""Approximate distinct counts, quantiles and heavy hitters over the silver table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.dates import month_start
from waybill.functions.exact import money_sum, percent
from waybill.functions.lines import is_late
from waybill.plans.gold import REGION_KEY

# HyperLogLog with 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
LG_REGISTERS = 14

QUANTILE_PERCENTS = (5, 25, 50, 75, 95, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

KEY_COLUMNS = ("customer_id", "product_card_id", "order_id")
# With this many counters, a key's line count is overestimated by less than 0.05% of all lines.
KEY_COUNTERS = 5_000
# At most 100 keys can each account for 1% of all lines; overestimation cannot double that number.
HEAVY_CANDIDATES = 200
# Per-partition sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def _distinct_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, LG_REGISTERS)


def estimate_deliveries(silver: DataFrame) -> DataFrame:
    """Estimate order counts and late rates per region. Only sketches are shuffled, not order IDs."""
    orders = F.hll_sketch_estimate(_distinct_sketch("order_id"))
    late_orders = F.hll_sketch_estimate(
        _distinct_sketch(F.when(is_late(), F.col("order_id")))
    )
    late_orders = F.least(late_orders, orders)
    return silver.groupBy(*REGION_KEY).agg(
        F.count("*").alias("line_count"),
        orders.alias("approx_orders"),
        late_orders.alias("approx_late_orders"),
        percent(late_orders, orders).alias("approx_late_rate_pct"),
    )


def daily_reach_summaries(silver: DataFrame) -> DataFrame:
    """Compute the line count and HLL sketches of customers and orders per market and order date."""
    return silver.groupBy("market", "order_date").agg(
        F.count("*").alias("line_count"),
        _distinct_sketch("customer_id").alias("customers"),
        _distinct_sketch("order_id").alias("orders"),
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct customers and orders per market.

    Merging sketches does not double-count IDs that appear on multiple days.
    """
    periods = F.create_map(
        F.lit("month"),
        month_start("order_date"),
        F.lit("year"),
        F.trunc("order_date", "year"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        summaries.select("*", F.explode(periods).alias("period_kind", "period_start"))
        .groupBy("market", "period_kind", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def order_value_quantiles(
    silver: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate order value quantiles per market. Results are actual order values, never interpolated."""
    order_values = (
        silver.where(F.isnotnull("sales"))
        .groupBy("market", "order_id")
        .agg(money_sum("sales").alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", [pct / 100 for pct in percents], QUANTILE_ACCURACY
    )
    return (
        order_values.groupBy("market")
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("at"),
        )
        .select(
            "market",
            "order_count",
            F.explode("at").alias("quantile_pct", "order_value"),
        )
        .select("market", "quantile_pct", "order_count", "order_value")
    )


def heavy_keys(
    silver: DataFrame, key_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Find each key column's heavy hitters (values in roughly 1% of all lines or more) in a single pass.

    Frequent-item sketches never underestimate, so there are no false negatives regardless of row order.
    """
    sketch_aggs = (
        F.expr(f"approx_top_k_accumulate({name}, {KEY_COUNTERS}) AS {name}")
        for name in key_columns
    )
    sketches = (
        silver.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("lines"), *sketch_aggs)
        .unpivot("lines", list(key_columns), "key_column", "sketch")
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {KEY_COUNTERS}), {HEAVY_CANDIDATES})"
    )
    return (
        sketches.groupBy("key_column")
        .agg(top_k.alias("candidates"), F.sum("lines").alias("total_lines"))
        .select(
            "key_column",
            F.inline("candidates").alias("key_value", "approx_lines"),
            "total_lines",
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_lines") * 100 >= F.col("total_lines"))
        )
    )
