"""Run the delivery analyses on a dataset directory. Output tables are written to a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.delivery import breakdowns, causes, orders, trends
from waybill.sources.dataset import silver_lines
from waybill.sources.day_table import DayTable
from waybill.sources.scratch import new_scratch_dir
from waybill.sources.tables import write_table


def delivery_for_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 10, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Write silver partitioned by date, then compute delivery performance for the given date range."""
    silver = DayTable(spark, f"{new_scratch_dir(spark, 'silver')}/silver")
    silver.overwrite(silver_lines(spark, data_dir))
    return breakdowns.performance_in_period(spark, silver.path, first_day, last_day)


def shipping_mode_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct order counts and line-weighted average shipping days per shipping mode."""
    return breakdowns.exact_mode_summary(silver_lines(spark, data_dir))


def delivery_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct orders, customers and late rates by market, mode and segment, with all subtotals."""
    return breakdowns.delivery_cube(silver_lines(spark, data_dir))


def shipping_days_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of actual shipping days per shipping mode and region."""
    return breakdowns.shipping_day_percentiles(silver_lines(spark, data_dir))


def worst_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities per market by the Wilson lower bound of their late rate."""
    return breakdowns.worst_destinations(silver_lines(spark, data_dir))


def monthly_delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly late rate alongside its prior-month and prior-year rates."""
    return trends.monthly_trend(silver_lines(spark, data_dir))


def late_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a region's late rate spikes above its recent baseline."""
    return trends.late_rate_anomalies(silver_lines(spark, data_dir))


def rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 28-day order counts, customer counts and late rates per market."""
    return trends.rolling_late_rate(silver_lines(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily backlog of unshipped lines, including how many are overdue."""
    return trends.open_backlog(silver_lines(spark, data_dir))


def lateness_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which order attributes tell most about late delivery."""
    return causes.lateness_associations(silver_lines(spark, data_dir))


def late_rate_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month late rate changes into shipping mode mix and rate effects."""
    return causes.mode_mix_effects(silver_lines(spark, data_dir))


def reorder_after_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reorder rates and average days to reorder for late and non-late orders."""
    return causes.reorders_after_delivery(silver_lines(spark, data_dir))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order fact table, with one row per order."""
    facts = orders.order_facts(silver_lines(spark, data_dir))
    return write_table(facts, f"{new_scratch_dir(spark, 'orders')}/order_facts")
