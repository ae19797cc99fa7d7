"""Bronze layer: raw exports with typed columns and ingestion metadata, partitioned by order date."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import parse_day
from waybill.schema import FIELD_BY_NAME
from waybill.sources import files
from waybill.sources.day_table import DayTable
from waybill.sources.exports import read_exports

log = logging.getLogger(__name__)

DEFAULT_SOURCE_NAME = "orders.csv"


def with_load_metadata(df: DataFrame, source_name: Column | str) -> DataFrame:
    """Add the ingestion timestamp and source file name columns."""
    return df.withColumns(
        {
            "ingestion_timestamp": F.current_timestamp(),
            "source_file_name": F.lit(source_name),
        }
    )


def with_order_date(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``order_date``. Unparseable dates become null, or fail the job if ``strict`` is set."""
    raw_date = F.col(FIELD_BY_NAME["order_date_raw"].header)
    return df.withColumn("order_date", parse_day(raw_date, strict))


def run_bronze(
    spark: SparkSession,
    exports_path: str,
    bronze_path: str,
    source_name: str = DEFAULT_SOURCE_NAME,
    strict: bool = False,
) -> int:
    """Overwrite the bronze table from the CSV exports and return the number of rows written.

    ``source_name`` is stored in every row. If ``strict`` is set, an invalid order date fails the job.
    """
    files.require_disjoint_paths(spark, exports_path, bronze_path)
    raw_df = with_load_metadata(read_exports(spark, exports_path), source_name)
    rows_written = DayTable(spark, bronze_path).overwrite(
        with_order_date(raw_df, strict)
    )
    log.info("bronze: %d rows written to %s", rows_written, bronze_path)
    return rows_written
