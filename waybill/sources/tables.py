"""Read and write plain Parquet tables, using the success marker to detect incomplete writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.session import WIDE_ROW_SETTINGS, sql_defaults
from waybill.sources import files

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class UncommittedTableError(RuntimeError):
    """Raised when a table is missing or its write has not been committed."""


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory with a committed write, or a single Parquet file."""
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}") or files.is_file(spark, path)


def require_committed(spark: SparkSession, path: str) -> None:
    if not is_committed(spark, path):
        raise UncommittedTableError(f"{path} is missing or was not written to the end")


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the success marker, even on clusters that disable it."""
    return rows.write.option(SUCCESS_MARKER_OPTION, True)


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation whose ``rows`` metric reports the row count after a write, without a second pass."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    with sql_defaults(rows.sparkSession, WIDE_ROW_SETTINGS):
        writer_with_success_marker(rows).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite ``path`` in a single pass, partitioned by the low-cardinality ``partition_column``.

    Each task keeps one file open per partition, so Spark does not have to sort the rows first.
    """
    with sql_defaults(
        rows.sparkSession,
        WIDE_ROW_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": 4},
    ):
        writer = (
            writer_with_success_marker(rows)
            .option("partitionOverwriteMode", "static")
            .mode("overwrite")
        )
        writer.partitionBy(partition_column).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    require_committed(spark, path)
    return spark.read.parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def publish(rows: DataFrame, path: str, sort_columns: Sequence[str]) -> int:
    """Overwrite a small table that may have concurrent readers, and return the number of rows written.

    If the table already exists, the rows are first written to a standby copy next to it. At least one copy
    is therefore always committed, even after an interruption, and ``read_published`` reads that one.
    """
    if is_committed(rows.sparkSession, path):
        rows = write_table(rows, _standby_path(path))
    rows, observation = counted(rows.orderBy(*sort_columns))
    writer_with_success_marker(rows).mode("overwrite").parquet(path)
    return observation.get["rows"]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table written by ``publish``."""
    is_being_replaced = not is_committed(spark, path) and is_committed(
        spark, _standby_path(path)
    )
    return read_table(spark, _standby_path(path) if is_being_replaced else path)


def _standby_path(path: str) -> str:
    return f"{path.rstrip('/')}.standby"
