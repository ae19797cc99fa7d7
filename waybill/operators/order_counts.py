"""Distinct order counts computed from order lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum


def aggregate_per_order(
    df: DataFrame,
    group_by: Sequence[str],
    flags: Mapping[str, Column],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate to one row per group and order, setting each flag if any line matches and summing ``measures``."""
    return df.groupBy(*group_by, "order_id").agg(
        *(F.bool_or(condition).alias(name) for name, condition in flags.items()),
        *(F.sum(expr).alias(name) for name, expr in (measures or {}).items()),
    )


def count_orders(
    df: DataFrame,
    group_by: Sequence[str],
    flags: Mapping[str, Column],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``total_orders``, an order count for each of ``flags`` and the sums of ``measures`` per group.

    An order counts towards a flag if any of its lines matches. Multiple ``count_distinct`` calls in one
    aggregation make Spark replicate every line once per count. Pre-aggregating to order level avoids
    this expansion and distributes even the largest group across all tasks.
    """
    measures = measures or {}
    return (
        aggregate_per_order(df, group_by, flags, measures)
        .groupBy(*group_by)
        .agg(
            F.count("order_id").alias("total_orders"),
            *(
                F.count(F.when(F.col(name), F.col("order_id"))).alias(name)
                for name in flags
            ),
            *(F.sum(name).alias(name) for name in measures),
        )
    )


def compute_control_totals(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute line count, distinct order count and revenue per group, for reconciling a load or rewrite."""
    return df.groupBy(*group_by).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("sales").alias("revenue"),
    )
