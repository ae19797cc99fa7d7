"""Sorted views and roll-ups of the gold tables.

The roll-ups sum gold counts, so an order that appears in two gold groups is double-counted.
See ``waybill.delivery.breakdowns`` for exact distinct counts, which require a scan of silver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.exact import Total, rounded_percent
from waybill.operators.ranking import with_sort_position
from waybill.plans.gold import CATEGORY_KEY, MODE_MARKET_KEY, REGION_KEY


def _ascending(*col_names: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in col_names]


def _descending_by(metric_col: str, *tie_breakers: str) -> list[Column]:
    return [F.desc_nulls_last(metric_col), *_ascending(*tie_breakers)]


def _summed_rate(count_col: str) -> Column:
    return rounded_percent(F.sum(count_col), F.sum("total_orders"))


def _unweighted_mean(metric_col: str) -> Column:
    return Total.of(metric_col).mean(F.count(metric_col))


def deliveries_by_region(delivery: DataFrame) -> DataFrame:
    """Return the delivery table sorted by market and region."""
    return with_sort_position(delivery, *_ascending(*REGION_KEY))


def categories_by_revenue(supplier: DataFrame) -> DataFrame:
    """Return the category table sorted by revenue, highest first."""
    return with_sort_position(supplier, *_descending_by("total_revenue", *CATEGORY_KEY))


def shipping_by_mode(shipping: DataFrame) -> DataFrame:
    """Return the shipping table sorted by mode and market."""
    return with_sort_position(shipping, *_ascending(*MODE_MARKET_KEY))


def delivery_summary(delivery: DataFrame) -> DataFrame:
    """Return late rates per market, highest first."""
    markets_df = delivery.groupBy("market").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("late_deliveries").alias("late_deliveries"),
        _summed_rate("late_deliveries").alias("late_rate_pct"),
    )
    return with_sort_position(markets_df, *_descending_by("late_rate_pct", "market"))


def top_categories(supplier: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by revenue, with their profit and margin."""
    order_by = _descending_by("total_revenue", *CATEGORY_KEY)
    metrics_df = supplier.select(
        *CATEGORY_KEY, "total_revenue", "total_profit", "profit_margin_pct"
    )
    return with_sort_position(metrics_df.orderBy(*order_by).limit(n), *order_by)


def shipping_mode_summary(shipping: DataFrame) -> DataFrame:
    """Roll up by shipping mode, highest late rate first. Shipping day averages weight all markets equally."""
    modes_df = shipping.groupBy("shipping_mode").agg(
        F.sum("total_orders").alias("total_orders"),
        _unweighted_mean("avg_days_shipping_real").alias("avg_days_real"),
        _unweighted_mean("avg_days_shipping_scheduled").alias("avg_days_scheduled"),
        _summed_rate("late_orders").alias("late_rate_pct"),
        _summed_rate("on_time_orders").alias("on_time_rate_pct"),
    )
    return with_sort_position(
        modes_df, *_descending_by("late_rate_pct", "shipping_mode")
    )


def kpi_overview(delivery: DataFrame, shipping: DataFrame) -> DataFrame:
    """Return one row with total orders, late deliveries, overall late rate and the mode with the lowest late rate."""
    best_mode_df = (
        shipping.groupBy("shipping_mode")
        .agg(_summed_rate("late_orders").alias("late_rate_pct"))
        .orderBy(*_ascending("late_rate_pct", "shipping_mode"))
        .limit(1)
        .select("shipping_mode")
    )
    return delivery.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("late_deliveries"), F.lit(0)).alias("late_deliveries"),
        _summed_rate("late_deliveries").alias("late_rate_pct"),
    ).withColumn("best_shipping_mode", best_mode_df.scalar())
