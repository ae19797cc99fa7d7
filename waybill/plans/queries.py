"""Run the daily pipeline and its reports on a dataset directory, writing tables to a scratch directory."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.plans import publishing, serving
from waybill.plans.bronze import run_bronze
from waybill.plans.daily_run import RunPaths, run_daily
from waybill.plans.gold import (
    DELIVERY,
    GOLD_TABLES,
    SHIPPING,
    SUPPLIER,
    GoldTable,
    write_gold,
)
from waybill.plans.silver import write_silver
from waybill.schema import FIELDS, SILVER_LINES_SCHEMA, order_key_fields_first
from waybill.sources import dataset
from waybill.sources.day_table import DayTable
from waybill.sources.exports import restore_records
from waybill.sources.scratch import new_scratch_dir

# The (mean, rate) columns reported for each gold table in the daily run summary.
_HEADLINE_METRICS = {
    DELIVERY: ("avg_shipping_delay_days", "late_delivery_rate_pct"),
    SUPPLIER: ("avg_product_price", "profit_margin_pct"),
    SHIPPING: ("avg_days_shipping_real", "on_time_rate_pct"),
}


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports into bronze and return the table with slugified column names."""
    paths = RunPaths.under(new_scratch_dir(spark, "bronze"))
    restore_records(dataset.export_lines(spark, data_dir), paths.exports)
    run_bronze(spark, paths.exports, paths.bronze)
    select_exprs = [
        f"`{field.header}` AS {field.slug}" for field in order_key_fields_first(FIELDS)
    ]
    return (
        DayTable(spark, paths.bronze)
        .read()
        .selectExpr(*select_exprs, "source_file_name", "order_date")
    )


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze order lines, write them to silver and return the table without ``silver_timestamp``."""
    silver_path = f"{new_scratch_dir(spark, 'silver')}/silver"
    write_silver(dataset.bronze_lines(spark, data_dir), silver_path)
    return (
        DayTable(spark, silver_path)
        .read()
        .select(SILVER_LINES_SCHEMA.names)
        .drop("silver_timestamp")
    )


def daily_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers on the archived exports and return the key metrics of every gold row."""
    paths = RunPaths.under(new_scratch_dir(spark, "daily"))
    restore_records(dataset.export_lines(spark, data_dir), paths.exports)
    run_daily(spark, paths, retry_delay=timedelta(0))
    summary_dfs = [
        table.read(spark, paths.gold)
        .select(F.lit(table.name), *table.key, "total_orders", *metric_cols)
        .toDF(
            "gold_table", "group_1", "group_2", "total_orders", "mean_value", "rate_pct"
        )
        for table, metric_cols in _HEADLINE_METRICS.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def _build_gold(spark: SparkSession, data_dir: str, *gold_tables: GoldTable) -> str:
    gold_path = new_scratch_dir(spark, "gold")
    write_gold(dataset.silver_lines(spark, data_dir), gold_path, gold_tables)
    return gold_path


def _build_and_read_gold_table(
    spark: SparkSession, data_dir: str, table: GoldTable
) -> DataFrame:
    return table.read(spark, _build_gold(spark, data_dir, table))


def gold_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of delivery outcomes by market and region."""
    return _build_and_read_gold_table(spark, data_dir, DELIVERY)


def gold_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of sales and profit by department and category."""
    return _build_and_read_gold_table(spark, data_dir, SUPPLIER)


def gold_shipping_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of shipping days and on-time performance by mode and market."""
    return _build_and_read_gold_table(spark, data_dir, SHIPPING)


def serve_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold delivery table sorted by market and region."""
    return serving.deliveries_by_region(
        _build_and_read_gold_table(spark, data_dir, DELIVERY)
    )


def serve_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold category table sorted by revenue, highest first."""
    return serving.categories_by_revenue(
        _build_and_read_gold_table(spark, data_dir, SUPPLIER)
    )


def serve_shipping_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold shipping table sorted by mode and market."""
    return serving.shipping_by_mode(
        _build_and_read_gold_table(spark, data_dir, SHIPPING)
    )


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late rates per market from the gold delivery table, highest first."""
    return serving.delivery_summary(
        _build_and_read_gold_table(spark, data_dir, DELIVERY)
    )


def top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by revenue from the gold category table."""
    return serving.top_categories(
        _build_and_read_gold_table(spark, data_dir, SUPPLIER), n
    )


def shipping_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the gold shipping table by shipping mode, highest late rate first."""
    return serving.shipping_mode_summary(
        _build_and_read_gold_table(spark, data_dir, SHIPPING)
    )


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four overview KPIs from the gold delivery and shipping tables."""
    gold_path = _build_gold(spark, data_dir, DELIVERY, SHIPPING)
    return serving.kpi_overview(
        DELIVERY.read(spark, gold_path), SHIPPING.read(spark, gold_path)
    )


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three report sections from the gold tables and return them as one DataFrame."""
    gold_path = _build_gold(spark, data_dir, *GOLD_TABLES)
    return publishing.combine_report_sections(
        publishing.run_report(spark, gold_path, new_scratch_dir(spark, "report"))
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard data from the gold tables and return the chart points."""
    gold_path = _build_gold(spark, data_dir, *GOLD_TABLES)
    return publishing.run_dashboard(
        spark, gold_path, new_scratch_dir(spark, "dashboard")
    )["charts"]
