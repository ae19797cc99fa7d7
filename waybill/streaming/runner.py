"""Shared helpers for reading tables as streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waybill.sources.day_table import DayTable
from waybill.sources.exports import MAX_FILE_AGE_OPTIONS


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files appended to ``path``, oldest first."""
    reader = spark.readStream.schema(schema).options(**MAX_FILE_AGE_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_day_table(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the rows appended to a bronze or silver table. Rewritten day partitions are read again.

    The partition column is moved to the end of the schema because Spark returns it last and cannot
    infer it while the table is empty.
    """
    table = DayTable(spark, path)
    fields = sorted(
        table.read().schema, key=lambda field: field.name == table.day_column
    )
    return stream_table(spark, path, StructType(fields), max_files)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, which must be idempotent.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If it is unset, the query processes
    all available data and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
