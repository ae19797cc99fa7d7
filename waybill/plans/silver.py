"""Silver layer: one complete row per order line, with standard column names and PII removed."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.dates import parse_day
from waybill.functions.lines import is_complete, named
from waybill.operators.dedup import deduplicate_keep_min
from waybill.schema import FIELDS, LINE_KEY, SILVER_LINES_SCHEMA
from waybill.sources import files
from waybill.sources.day_table import DayTable

log = logging.getLogger(__name__)

PRIVATE_FIELDS = tuple(field.name for field in FIELDS if field.private)

_STANDARD_NAMES = {
    alias: field.name for field in FIELDS for alias in (field.header, field.slug)
}


@dataclass(frozen=True)
class CleaningReport:
    rows_before: int
    rows_dropped: int
    rows_written: int


def with_standard_names(bronze: DataFrame) -> DataFrame:
    """Rename columns from CSV headers or slugs to standard names, leaving unknown columns unchanged."""
    return bronze.toDF(*(_STANDARD_NAMES.get(name, name) for name in bronze.columns))


def without_private_fields(
    lines: DataFrame, also_private: Collection[str] = ()
) -> DataFrame:
    """Drop PII columns and the standard names in ``also_private``, including header and slug aliases."""
    private_names = {*PRIVATE_FIELDS, *also_private}
    return lines.drop(
        *(
            name
            for name in lines.columns
            if _STANDARD_NAMES.get(name, name) in private_names
        )
    )


def with_shipping_date(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``shipping_date``. An invalid date string yields null, or fails the job if ``strict``."""
    if "shipping_date_raw" not in lines.columns:
        return lines.withColumn("shipping_date", F.lit(None).cast("date"))
    return lines.withColumn(
        "shipping_date", parse_day(F.col("shipping_date_raw"), strict)
    )


def through_quality_gate(lines: DataFrame, first_by: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete lines, then deduplicate by key, keeping the minimum row in silver column order.

    Filtering first prevents an incomplete line from being kept over a complete duplicate.
    Columns in ``first_by`` take precedence in the comparison.
    """
    input_columns = lines.columns
    standard_columns = [
        name for name in SILVER_LINES_SCHEMA.names if name in input_columns
    ]
    df = lines.select(
        *standard_columns,
        *(named(name) for name in input_columns if name not in standard_columns)
    )
    return deduplicate_keep_min(df.where(is_complete()), LINE_KEY, first_by)


def clean_bronze(
    bronze: DataFrame,
    strict: bool = False,
    also_private: Collection[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Transform bronze rows into silver rows, all with the same ``silver_timestamp``."""
    return (
        bronze.transform(without_private_fields, also_private)
        .transform(with_standard_names)
        .transform(with_shipping_date, strict)
        .transform(through_quality_gate, first_by)
        .withColumn("silver_timestamp", F.current_timestamp())
    )


def write_silver(
    bronze: DataFrame,
    silver_path: str,
    strict: bool = False,
    also_private: Collection[str] = (),
) -> CleaningReport:
    """Overwrite silver with the cleaned rows of a stored bronze table, scanning the data once.

    The bronze row count comes from Parquet footers. An observed metric upstream of the shuffle
    would overcount when tasks are retried after an executor is lost.
    """
    rows_before = bronze.count()
    rows_written = DayTable(bronze.sparkSession, silver_path).overwrite(
        clean_bronze(bronze, strict, also_private)
    )
    report = CleaningReport(rows_before, rows_before - rows_written, rows_written)
    log.info("silver: %s", report)
    return report


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    strict: bool = False,
    also_private: Collection[str] = (),
) -> CleaningReport:
    """Overwrite silver with cleaned bronze rows and return the input, dropped and written row counts.

    With ``strict``, an invalid shipping date fails the job. ``also_private`` lists additional
    columns to drop, such as ``customer_last_name``.
    """
    files.require_disjoint_paths(spark, bronze_path, silver_path)
    return write_silver(
        DayTable(spark, bronze_path).read(), silver_path, strict, also_private
    )
