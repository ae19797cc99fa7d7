"""Approximate queries over a dataset directory. Intermediate tables are written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from waybill.estimates import sketches
from waybill.sources.dataset import silver_lines
from waybill.sources.scratch import new_scratch_dir
from waybill.sources.tables import write_table


def approx_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order counts and late rates per region."""
    return sketches.estimate_deliveries(silver_lines(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sketches to a table and use it to estimate distinct customers and orders per period."""
    summaries = sketches.daily_reach_summaries(silver_lines(spark, data_dir))
    return sketches.reach_by_period(
        write_table(summaries, f"{new_scratch_dir(spark, 'reach')}/daily_summaries")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per market."""
    return sketches.order_value_quantiles(silver_lines(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, products and orders that account for a large share of all lines."""
    return sketches.heavy_keys(silver_lines(spark, data_dir))
