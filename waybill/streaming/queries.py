"""Run the streaming jobs on a dataset directory by replaying its tables in arrival order.

Rows are replayed unchanged in a few batches. After each batch, the job resumes from its checkpoint,
processes the new data and stops, like a scheduled streaming job. Tables are written to a scratch directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.maintenance.merge import read_silver_with_change_id
from waybill.operators.batches import split_by_arrival_time
from waybill.operators.order_counts import compute_control_totals
from waybill.plans.gold import SHIPPING
from waybill.plans.silver import with_standard_names
from waybill.schema import LINE_KEY, SILVER_LINES_SCHEMA
from waybill.session import run_concurrently
from waybill.sources import dataset, files
from waybill.sources.day_table import DayTable
from waybill.sources.exports import restore_files, stream_exports
from waybill.sources.scratch import new_scratch_dir
from waybill.sources.tables import read_published
from waybill.streaming import layers, overdue, totals
from waybill.streaming.runner import stream_table

REPLAY_BATCH_COUNT = 3

# Columns that describe the current status of a merged order line.
STATUS_COLUMNS = (
    *LINE_KEY,
    "customer_id",
    "order_date",
    "shipping_date",
    "market",
    "shipping_mode",
    "order_status",
    "delivery_status",
    "order_item_quantity",
    "sales",
    "last_change_id",
)


def _replay_as_stream(
    df: DataFrame,
    time_column: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Replay ``df`` in batches by arrival time, calling ``start_query`` with the stream and a checkpoint path."""
    spark = df.sparkSession
    work_dir = new_scratch_dir(spark, "replay")
    landing = f"{work_dir}/landing"
    batches = split_by_arrival_time(df, time_column, REPLAY_BATCH_COUNT)
    run_concurrently(
        spark,
        lambda i: batches[i].write.parquet(f"{landing}/{i}"),
        range(REPLAY_BATCH_COUNT),
    )
    for i in range(REPLAY_BATCH_COUNT):
        files.rename(spark, f"{landing}/{i}", f"{landing}/{i}.arrived")
        start_query(
            stream_table(spark, f"{landing}/*.arrived", df.schema),
            f"{work_dir}/checkpoint",
        ).awaitTermination()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived export files into bronze and return totals per file and order date.

    The archive has no arrival times, so the first file by name is replayed alone, followed by the rest.
    """
    work_dir = new_scratch_dir(spark, "bronze")
    archive = dataset.export_lines(spark, data_dir)
    is_first_file = F.col("file_name") == archive.agg(F.min("file_name")).first()[0]
    for batch_df in (archive.where(is_first_file), archive.where(~is_first_file)):
        restore_files(batch_df, f"{work_dir}/landing")
        records = stream_exports(spark, f"{work_dir}/landing")
        layers.start_bronze_ingest(
            records, f"{work_dir}/bronze", f"{work_dir}/checkpoint"
        ).awaitTermination()
    bronze_df = with_standard_names(DayTable(spark, f"{work_dir}/bronze").read())
    control_totals = compute_control_totals(
        bronze_df, ["source_file_name", "order_date"]
    )
    return control_totals.withColumnRenamed("line_count", "row_count")


def stream_silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze loads into silver as they arrive, and return the result without ``silver_timestamp``."""
    silver_path = f"{new_scratch_dir(spark, 'silver')}/silver"
    _replay_as_stream(
        dataset.bronze_lines(spark, data_dir),
        "ingestion_timestamp",
        lambda bronze, checkpoint: layers.start_silver_transform(
            bronze, silver_path, checkpoint
        ),
    )
    return (
        DayTable(spark, silver_path)
        .read()
        .select(SILVER_LINES_SCHEMA.names)
        .drop("silver_timestamp")
    )


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes into a copy of silver as they arrive, and return the final status of each line."""
    silver = DayTable(spark, f"{new_scratch_dir(spark, 'silver')}/silver")
    silver.overwrite(dataset.silver_lines(spark, data_dir))
    _replay_as_stream(
        dataset.line_changes(spark, data_dir),
        "received_at",
        lambda changes, checkpoint: layers.start_silver_merge(
            changes, silver.path, checkpoint
        ),
    )
    return read_silver_with_change_id(silver).select(*STATUS_COLUMNS)


def stream_gold_shipping_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold shipping table as cleaned lines arrive, and return it."""
    gold_path = new_scratch_dir(spark, "gold")
    _replay_as_stream(
        dataset.silver_lines(spark, data_dir),
        "silver_timestamp",
        lambda silver, checkpoint: totals.start_shipping_analysis(
            silver, gold_path, checkpoint
        ),
    )
    return SHIPPING.read(spark, gold_path)


def stream_daily_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by order date and market as cleaned lines arrive, and return the totals."""
    work_dir = new_scratch_dir(spark, "daily-sales")
    _replay_as_stream(
        dataset.silver_lines(spark, data_dir),
        "silver_timestamp",
        lambda silver, checkpoint: totals.start_daily_sales(
            silver, f"{work_dir}/totals", f"{work_dir}/too_late", checkpoint
        ),
    )
    return read_published(spark, f"{work_dir}/totals")


def stream_overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract alerts for overdue lines as changes arrive, and return the remaining alerts."""
    alerts_path = f"{new_scratch_dir(spark, 'alerts')}/alerts"
    _replay_as_stream(
        dataset.line_changes(spark, data_dir),
        "received_at",
        lambda changes, checkpoint: overdue.start_overdue_alerts(
            changes, alerts_path, checkpoint
        ),
    )
    return (
        overdue.get_alert_table(spark, alerts_path)
        .read()
        .select(*overdue.ALERT_COLUMNS)
    )
