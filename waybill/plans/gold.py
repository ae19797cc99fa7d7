"""Gold layer: the three aggregate tables built from silver.

Counts are of distinct orders, while sums and means are over order lines. An order is counted under every
group and status that any of its lines has. Grouping keys are matched exactly, and null forms its own group.

Each table is built in two steps, additive totals and then derived metrics, so that the
incremental jobs can maintain the totals and reuse the second step.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import Total, rounded_percent, rounded_ratio
from waybill.functions.lines import delay_days, has_status
from waybill.operators.order_counts import count_orders
from waybill.schema import CANCELED, EARLY, LATE, ON_TIME
from waybill.session import run_concurrently
from waybill.sources import files, tables
from waybill.sources.day_table import DayTable

log = logging.getLogger(__name__)

REGION_KEY = ("market", "order_region")
CATEGORY_KEY = ("department_name", "category_name")
MODE_MARKET_KEY = ("shipping_mode", "market")

# Maps each order count column to the delivery status it counts.
DELIVERY_COUNTS = {
    "late_deliveries": LATE,
    "on_time_deliveries": ON_TIME,
    "advance_deliveries": EARLY,
    "canceled_deliveries": CANCELED,
}
SHIPPING_COUNTS = {
    "late_orders": LATE,
    "on_time_orders": ON_TIME,
    "early_orders": EARLY,
}

# The silver columns that the category table sums or averages.
SALES_AMOUNTS = (
    "sales",
    "order_profit_per_order",
    "order_item_discount_rate",
    "order_item_profit_ratio",
    "product_price",
)
SALES_MEASURES = ("order_item_quantity", *SALES_AMOUNTS)


def status_conditions(status_by_column: dict[str, str]) -> dict[str, Column]:
    return {name: has_status(status) for name, status in status_by_column.items()}


def shipping_day_terms() -> dict[str, Column]:
    """Return the per-line sum and count terms for averaging actual, scheduled and delay days."""
    day_cols = {
        "real": F.col("days_shipping_real"),
        "scheduled": F.col("days_shipping_scheduled"),
        "delay": delay_days(),
    }
    sum_terms = {f"{name}_sum": col for name, col in day_cols.items()}
    return sum_terms | {
        f"{name}_lines": col.isNotNull().cast("int") for name, col in day_cols.items()
    }


def _mean(measure: str, scale: int = 2) -> Column:
    return rounded_ratio(F.col(f"{measure}_sum"), F.col(f"{measure}_lines"), scale)


def _mean_amount(amount_col: str, scale: int = 2) -> Column:
    return Total.stored(amount_col).mean(F.col(f"{amount_col}_lines"), scale)


def _total_amount(amount_col: str) -> Column:
    return F.when(F.col(f"{amount_col}_lines") > 0, Total.stored(amount_col).money())


def _percent_of_orders(count_col: str) -> Column:
    return rounded_percent(F.col(count_col), F.col("total_orders"))


def delivery_performance(silver: DataFrame) -> DataFrame:
    """Aggregate delivery outcomes and shipping delays by market and region."""
    totals_df = count_orders(
        silver, REGION_KEY, status_conditions(DELIVERY_COUNTS), shipping_day_terms()
    )
    return totals_df.select(
        *REGION_KEY,
        "total_orders",
        *DELIVERY_COUNTS,
        _mean("real").alias("avg_days_shipping_real"),
        _mean("scheduled").alias("avg_days_shipping_scheduled"),
        _mean("delay").alias("avg_shipping_delay_days"),
        _percent_of_orders("late_deliveries").alias("late_delivery_rate_pct"),
    )


def shipping_analysis(silver: DataFrame) -> DataFrame:
    """Aggregate actual vs. scheduled shipping days and on-time performance by shipping mode and market."""
    status_flags = status_conditions(SHIPPING_COUNTS)
    return compute_shipping_metrics(
        count_orders(silver, MODE_MARKET_KEY, status_flags, shipping_day_terms())
    )


def compute_shipping_metrics(totals_df: DataFrame) -> DataFrame:
    """Derive the shipping table from order counts and summed ``shipping_day_terms``."""
    return totals_df.select(
        *MODE_MARKET_KEY,
        "total_orders",
        _mean("real").alias("avg_days_shipping_real"),
        _mean("scheduled").alias("avg_days_shipping_scheduled"),
        _mean("delay").alias("avg_delay_days"),
        *SHIPPING_COUNTS,
        _percent_of_orders("on_time_orders").alias("on_time_rate_pct"),
        _percent_of_orders("late_orders").alias("late_rate_pct"),
        _percent_of_orders("early_orders").alias("early_rate_pct"),
    )


def supplier_performance(silver: DataFrame) -> DataFrame:
    """Aggregate sales, profit and discounts by department and category."""
    return compute_supplier_metrics(aggregate_sales(silver, CATEGORY_KEY))


def aggregate_sales(
    df: DataFrame, group_by: Sequence[str], subgroup_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the distinct order count and each sales measure's unrounded sum and non-null count per group.

    Orders are deduplicated separately from the measures. In a single aggregation with ``count_distinct``,
    all the partial sums would be shuffled once per order. ``subgroup_by`` splits a group's measures
    into subtotal rows that sum to the group totals.
    """
    orders_df = df.select(*group_by, "order_id").distinct()
    measures_df = df.select(*group_by, *subgroup_by, *SALES_MEASURES)
    return (
        orders_df.unionByName(measures_df, allowMissingColumns=True)
        .groupBy(*group_by, *subgroup_by)
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("order_item_quantity").alias("order_item_quantity_sum"),
            *(
                expr
                for amount_col in SALES_AMOUNTS
                for expr in Total.of(amount_col).columns(amount_col)
            ),
            *(F.count(measure).alias(f"{measure}_lines") for measure in SALES_MEASURES),
        )
    )


def compute_supplier_metrics(totals_df: DataFrame) -> DataFrame:
    """Derive the category table from ``aggregate_sales`` output. The margin is computed from rounded totals."""
    margin = Total.stored("order_profit_per_order").percent_of(Total.stored("sales"))
    return totals_df.select(
        *CATEGORY_KEY,
        "total_orders",
        F.when(
            F.col("order_item_quantity_lines") > 0, F.col("order_item_quantity_sum")
        ).alias("total_units_sold"),
        _total_amount("sales").alias("total_revenue"),
        _total_amount("order_profit_per_order").alias("total_profit"),
        _mean_amount("order_item_discount_rate", 4).alias("avg_discount_rate"),
        _mean_amount("order_item_profit_ratio", 4).alias("avg_profit_ratio"),
        _mean_amount("product_price").alias("avg_product_price"),
        F.when(F.col("order_profit_per_order_lines") > 0, margin).alias(
            "profit_margin_pct"
        ),
    )


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its directory name under the gold path, grouping columns and build function."""

    name: str
    key: tuple[str, str]
    build: Callable[[DataFrame], DataFrame]

    def path(self, gold_path: str) -> str:
        return f"{gold_path}/{self.name}"

    def store(self, df: DataFrame, gold_path: str) -> int:
        """Overwrite the table with ``df``, sorted by key with nulls first, and return the row count."""
        rows_written = tables.publish(df, self.path(gold_path), self.key)
        log.info("%s: %d rows written", self.name, rows_written)
        return rows_written

    def read(self, spark: SparkSession, gold_path: str) -> DataFrame:
        return tables.read_published(spark, self.path(gold_path))


DELIVERY = GoldTable("delivery_performance", REGION_KEY, delivery_performance)
SUPPLIER = GoldTable("supplier_performance", CATEGORY_KEY, supplier_performance)
SHIPPING = GoldTable("shipping_analysis", MODE_MARKET_KEY, shipping_analysis)
GOLD_TABLES = (DELIVERY, SUPPLIER, SHIPPING)


def write_gold(
    silver: DataFrame, gold_path: str, gold_tables: Sequence[GoldTable] = GOLD_TABLES
) -> dict[str, int]:
    """Build and overwrite the gold tables concurrently and return the row count per table."""

    def rebuild_table(table: GoldTable) -> tuple[str, int]:
        return table.name, table.store(table.build(silver), gold_path)

    return dict(run_concurrently(silver.sparkSession, rebuild_table, gold_tables))


def run_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    gold_tables: Sequence[GoldTable] = GOLD_TABLES,
) -> dict[str, int]:
    """Overwrite the gold tables from the stored silver table and return the row count per table."""
    files.require_disjoint_paths(
        spark, silver_path, *(table.path(gold_path) for table in gold_tables)
    )
    return write_gold(DayTable(spark, silver_path).read(), gold_path, gold_tables)
