"""Streaming writes to the bronze and silver layers.

These jobs append through ``DayTable`` rather than Spark's file sink, whose metadata log would hide any
later compaction, merge or erasure from readers.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.maintenance.merge import merge_changes
from waybill.operators.joins import null_safe_join
from waybill.plans.bronze import with_load_metadata, with_order_date
from waybill.plans.silver import (
    clean_bronze,
    with_standard_names,
    without_private_fields,
)
from waybill.schema import LINE_KEY
from waybill.sources import files
from waybill.sources.day_table import DayTable
from waybill.sources.order_days import OrderDays
from waybill.sources.scratch import Scratch
from waybill.streaming.runner import start_foreach_batch


def start_bronze_ingest(
    records: DataFrame, bronze_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Append records from ``stream_exports`` to bronze, ingesting each file exactly once."""
    bronze_df = with_order_date(with_load_metadata(records, F.col("source_file_name")))
    DayTable(records.sparkSession, bronze_path).create_if_missing(bronze_df.schema)
    last_started_path = f"{checkpoint_path}/last_begun.json"

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze = DayTable(batch_df.sparkSession, bronze_path)
        if files.read_json(bronze.spark, last_started_path) == batch_id:
            batch_df = _exclude_ingested_rows(batch_df, bronze)
        else:
            files.write_json(bronze.spark, last_started_path, batch_id)
        bronze.append(batch_df)

    return start_foreach_batch(bronze_df, append_batch, checkpoint_path, every)


def _exclude_ingested_rows(batch_df: DataFrame, bronze: DayTable) -> DataFrame:
    """Exclude rows written by an earlier attempt at this batch. Retries keep the same ingestion timestamp."""
    loaded_at = batch_df.agg(F.max("ingestion_timestamp")).scalar()
    existing_df = bronze.read().where(bronze.on_days(bronze.count_by_day(batch_df)))
    return batch_df.exceptAll(
        existing_df.where(F.col("ingestion_timestamp") == loaded_at).select(
            batch_df.columns
        )
    )


def start_silver_transform(
    bronze: DataFrame,
    silver_path: str,
    checkpoint_path: str,
    every: str | None = None,
    also_private: Collection[str] = (),
) -> StreamingQuery:
    """Clean and deduplicate a bronze stream into silver, keeping the first ingested record for each line.

    Batches are deduplicated against the keys already in silver, so duplicates are dropped however late
    they arrive. The lookup scans only partitions that already contain lines for the batch's orders.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver = DayTable(batch_df.sparkSession, silver_path)
        order_days = OrderDays(silver)
        with Scratch(silver.spark, "cleaned") as scratch:
            lines = scratch.stage(
                clean_bronze(batch_df, first_by=["ingestion_timestamp"])
            )
            silver.create_if_missing(lines.schema)
            silver.recover()
            existing_df = silver.read()
            existing_keys = existing_df.where(
                silver.on_days(order_days.days_of(existing_df, lines))
            ).select(*LINE_KEY)
            silver.append(null_safe_join(lines, existing_keys, LINE_KEY, "left_anti"))
        order_days.mark_current()

    standardized_df = with_standard_names(without_private_fields(bronze, also_private))
    return start_foreach_batch(standardized_df, append_batch, checkpoint_path, every)


def start_silver_merge(
    changes: DataFrame, silver_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of changes, which may be out of order or duplicated, into the silver table."""
    return start_foreach_batch(
        changes, lambda df, _: merge_changes(df, silver_path), checkpoint_path, every
    )
