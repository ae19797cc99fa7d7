"""Entry points that run the maintenance jobs on a dataset directory, modifying scratch copies of its tables."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.maintenance.erasure import erase_customers
from waybill.maintenance.incremental_gold import refresh_categories, start_categories
from waybill.maintenance.merge import merge_changes, read_silver_with_change_id
from waybill.maintenance.reload import reload_days
from waybill.maintenance.restatement import restatement_diff
from waybill.maintenance.sharing import run_share_export
from waybill.maintenance.status_history import status_history
from waybill.operators.batches import split_by_arrival_time
from waybill.operators.order_counts import compute_control_totals
from waybill.plans.gold import SUPPLIER
from waybill.plans.silver import clean_bronze
from waybill.schema import LINE_COLUMNS
from waybill.session import run_concurrently
from waybill.sources import dataset
from waybill.sources.day_table import DayTable
from waybill.sources.scratch import new_scratch_dir
from waybill.sources.tables import write_table


def _write_day_table(df: DataFrame, name: str) -> DayTable:
    table = DayTable(
        df.sparkSession, f"{new_scratch_dir(df.sparkSession, name)}/{name}"
    )
    table.overwrite(df)
    return table


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into silver and return the resulting lines with their last applied change id."""
    silver = _write_day_table(dataset.silver_lines(spark, data_dir), "silver")
    merge_changes(dataset.line_changes(spark, data_dir), silver.path)
    return read_silver_with_change_id(silver).select(*LINE_COLUMNS, "last_change_id")


def silver_reload_dates(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc),
    first_day: date = date(2024, 6, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Build silver as of ``built_at``, backfill a date range, and return daily control totals."""
    bronze = dataset.bronze_lines(spark, data_dir)
    silver = _write_day_table(
        clean_bronze(bronze.where(F.col("ingestion_timestamp") < built_at)), "silver"
    )
    reload_days(bronze, silver.path, first_day, last_day)
    is_reloaded = F.col("order_date").between(first_day, last_day)
    return compute_control_totals(silver.read(), ["order_date"]).withColumn(
        "is_reloaded", is_reloaded
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Build the gold category table, apply the change feed in incremental batches, and return the result."""
    scratch_dir = new_scratch_dir(spark, "incremental-gold")
    state_path = f"{scratch_dir}/state"
    gold_path = f"{scratch_dir}/gold"
    start_categories(dataset.silver_lines(spark, data_dir), state_path, gold_path)
    for changes in split_by_arrival_time(
        dataset.line_changes(spark, data_dir), "received_at", batches
    ):
        refresh_categories(changes, state_path, gold_path)
    return SUPPLIER.read(spark, gold_path)


def gold_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the change feed would restate each region's delivery metrics."""
    return restatement_diff(
        dataset.silver_lines(spark, data_dir), dataset.line_changes(spark, data_dir)
    )


def line_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each line's order and delivery status."""
    history = status_history(dataset.line_changes(spark, data_dir))
    return write_table(
        history, f"{new_scratch_dir(spark, 'history')}/line_status_history"
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer erasure requests to bronze and silver, and return audit counts per layer and day."""
    layer_readers = {"bronze": dataset.bronze_lines, "silver": dataset.silver_lines}

    def erase_from_layer(layer: str) -> DataFrame:
        table = _write_day_table(layer_readers[layer](spark, data_dir), layer)
        audit = erase_customers(dataset.erasure_requests(spark, data_dir), table.path)
        return audit.select(F.lit(layer).alias("layer_name"), "*")

    bronze_audit, silver_audit = run_concurrently(
        spark, erase_from_layer, layer_readers
    )
    return bronze_audit.union(silver_audit)


def silver_share_export(
    spark: SparkSession, data_dir: str, salt: str = "demo-salt"
) -> DataFrame:
    """Export pseudonymized lines as CSV and return them. Production exports need a secret salt."""
    return run_share_export(
        dataset.silver_lines(spark, data_dir),
        f"{new_scratch_dir(spark, 'share')}/lines",
        salt,
    )
